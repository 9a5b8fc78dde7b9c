"""Whole jobs over a data folder.

Each public function takes ``(spark, data_dir)``: it reads the input tables of
``data_dir`` under their declared schemas, runs the operators, and returns the
report as a DataFrame. Jobs that store tables write them under the cluster's
shared folder (``spark.checkpoint.dir``) by Spark's own writers.
"""
