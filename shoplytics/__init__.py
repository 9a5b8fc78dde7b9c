"""shoplytics: customer analytics for retail order data on Apache Spark.

The library turns raw order tables into audited, typed tables and into the
reports an analytics team asks of them: 90-day churn by customer and product
attributes, monthly cohort retention, and recency/frequency/monetary (RFM)
segmentation. Every operator is a DataFrame-in, DataFrame-out function built
from Spark's own relational operators, so Catalyst and adaptive execution plan
the work and it scales out with the cluster.

Layout:

* ``sources``   -- declared schemas, readers and stored tables.
* ``functions`` -- reusable column expressions (purchase validity, whole days,
  half-up rounding, banding, text parsing).
* ``operators`` -- the analytical building blocks (quality audits, sales
  cleaning, churn, cohorts, RFM, distributed tiles, sketches, models).
* ``plans``     -- whole jobs over a data folder: each reads the input tables,
  runs the operators and stores or returns the result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
