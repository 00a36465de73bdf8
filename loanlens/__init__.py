"""Loan-portfolio analytics on Apache Spark.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so the same code runs on a laptop and on a cluster.

Subpackages:

- ``sources``: reading the lending tables with their declared schemas, CSV and
  JDBC transfer, SQL pass-through and versioned table writes.
- ``functions``: shared column expressions (money sums, rounding, rates, day
  counts, labels and message formatting).
- ``operators``: the reports, integrity checks, client mutations, servicing
  jobs and analytics.
- ``plans``: runnable jobs that read a folder of tables, run an operator and,
  where the job calls for it, write its output.
- ``streaming``: Structured Streaming versions of the ingestion, reporting and
  alerting jobs.
"""

__version__ = "0.1.0"
