"""skyfold: order, telemetry, security and cost analytics as Spark DataFrame jobs.

Operators are plain functions over DataFrames and Columns. Jobs (``run_*``
functions in :mod:`skyfold.plans` and :mod:`skyfold.streaming`) read the
source tables from a folder, compose the operators and return a DataFrame.
Planning and execution are left to Spark.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
