"""Structured Streaming versions of the incremental jobs.

Every job reads its input folder (or file) as a file stream and keeps its state in
the query's checkpoint. Rows go to Spark's file sink, whose log makes each appear
once. Changed aggregates are added as one part per batch and read as the newest
row per key, so a batch that is written again after a stop counts once.
"""
