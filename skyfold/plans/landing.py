"""Landing-zone housekeeping: storage lifecycle actions and ingest run statistics.

The landed files are the distinct ``source_file`` values of the order feed,
each with its first landing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.stats import count_if
from skyfold.plans.orders import order_feed
from skyfold.plans.quality import validate_files
from skyfold.session import prepare

# Lifecycle rules: path prefix, action, minimum age in days (older files qualify),
# and the action's strength (the strongest qualifying action wins).
LIFECYCLE_RULES = [
    ("landing/", "cool", 30, 1),
    ("landing/", "archive", 90, 2),
    ("landing/", "delete", 365, 3),
    ("tmp/", "temp_cleanup", 7, 4),
    ("temp/", "temp_cleanup", 7, 4),
]


def landed_files(feed: DataFrame) -> DataFrame:
    return feed.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))


def lifecycle_actions(files: DataFrame, as_of=None) -> DataFrame:
    """The strongest lifecycle action per file by prefix and age in whole days ('none' if no rule fires).

    The rule table is a short literal list, broadcast to the files.
    """
    spark = files.sparkSession
    if as_of is None:
        as_of = files.agg(F.max("landed_at")).first()[0]
    rules = spark.createDataFrame(LIFECYCLE_RULES, "prefix string, action string, min_age_days int, strength int")
    aged = files.withColumn("age_days", F.datediff(F.lit(as_of).cast("date"), F.to_date("landed_at")))
    hits = aged.join(F.broadcast(rules), F.col("source_file").startswith(F.col("prefix"))
                     & (F.col("age_days") > F.col("min_age_days")), "left")
    best = hits.groupBy("source_file", "landed_at", "age_days").agg(
        F.max(F.struct("strength", "action", "prefix")).alias("b"))
    return best.select("source_file", "landed_at", "age_days",
                       F.coalesce(F.col("b.action"), F.lit("none")).alias("action"),
                       F.col("b.prefix").alias("matched_prefix"))


def run_lifecycle_actions(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    prepare(spark)
    return lifecycle_actions(landed_files(order_feed(spark, data_dir)), as_of)


def ingest_runs(feed: DataFrame) -> DataFrame:
    """One ingest run per landed file: its landing span and whether its rows pass validation."""
    span = feed.groupBy("source_file").agg(F.min("landed_at").alias("started_at"),
                                           F.max("landed_at").alias("ended_at"))
    checks = validate_files(feed).select("source_file", "passed")
    return span.join(checks, "source_file").select(
        "source_file", "started_at", "ended_at",
        F.when(F.col("passed"), "Succeeded").otherwise("Failed").alias("status"),
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1000.0).alias("duration_ms"))


def run_stats(runs: DataFrame, as_of=None, lookback_hours: int = 24) -> DataFrame:
    """Succeeded and failed runs, success percent, and mean/min/max of non-zero durations over the span."""
    if as_of is None:
        as_of = runs.agg(F.max("started_at")).first()[0]
    recent = runs.filter((F.col("started_at") > F.lit(as_of) - F.expr(f"INTERVAL {lookback_hours} HOURS"))
                         & (F.col("started_at") <= F.lit(as_of)))
    d = F.nullif(F.col("duration_ms"), F.lit(0.0))
    return recent.agg(
        F.count(F.lit(1)).alias("runs"), count_if(F.col("status") == "Succeeded").alias("succeeded"),
        count_if(F.col("status") == "Failed").alias("failed"),
        F.avg(d).alias("avg_duration_ms"), F.min(d).alias("min_duration_ms"), F.max(d).alias("max_duration_ms"),
    ).withColumn("success_percent",
                 F.coalesce(F.round(100.0 * F.col("succeeded") / F.nullif(F.col("runs"), F.lit(0)), 1), F.lit(0.0)))


def run_run_stats(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    prepare(spark)
    return run_stats(ingest_runs(order_feed(spark, data_dir)), as_of)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# housekeeping reports return; the tests compare the Spark jobs with them.

LIFECYCLE_ACTIONS_SQL = """
WITH files AS (SELECT source_file, min(landed_at) AS landed_at FROM order_feed GROUP BY 1),
bound AS (SELECT max(landed_at) AS m FROM files),
aged AS (SELECT f.*, date_diff('day', CAST(f.landed_at AS DATE), CAST(bound.m AS DATE)) AS age_days FROM files f, bound),
rules AS (SELECT * FROM (VALUES ('landing/', 'cool', 30, 1), ('landing/', 'archive', 90, 2),
                                ('landing/', 'delete', 365, 3), ('tmp/', 'temp_cleanup', 7, 4),
                                ('temp/', 'temp_cleanup', 7, 4)) AS t(prefix, action, min_age, strength)),
hits AS (
    SELECT a.*, r.action, r.prefix, r.strength FROM aged a
    LEFT JOIN rules r ON starts_with(a.source_file, r.prefix) AND a.age_days > r.min_age
    QUALIFY row_number() OVER (PARTITION BY a.source_file ORDER BY r.strength DESC NULLS LAST, r.action DESC,
                               r.prefix DESC) = 1)
SELECT source_file, landed_at, CAST(age_days AS INTEGER) AS age_days, coalesce(action, 'none') AS action,
       prefix AS matched_prefix
FROM hits
"""

RUN_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM order_feed),
checks AS (
    SELECT source_file,
           count(*) FILTER (WHERE order_id IS NULL)
           + count(*) FILTER (WHERE coalesce(NOT (isfinite(TRY_CAST(trim(amount) AS DOUBLE))
                                                  AND TRY_CAST(trim(amount) AS DOUBLE) > 0), true))
           + count(*) FILTER (WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                 AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false))
           + count(*) FILTER (WHERE NOT coalesce(status IN ('pending', 'processing', 'completed', 'cancelled',
                                                            'refunded', 'unknown'), false)) AS bad
    FROM d GROUP BY 1),
runs AS (
    SELECT f.source_file, min(landed_at) AS started_at,
           CAST(epoch_us(max(landed_at)) - epoch_us(min(landed_at)) AS DOUBLE) / 1000.0 AS duration_ms,
           CASE WHEN any_value(c.bad) = 0 THEN 'Succeeded' ELSE 'Failed' END AS status
    FROM order_feed f JOIN checks c ON c.source_file = f.source_file GROUP BY 1),
bound AS (SELECT max(started_at) AS m FROM runs),
recent AS (SELECT r.* FROM runs r, bound WHERE started_at > bound.m - INTERVAL 24 HOUR AND started_at <= bound.m)
SELECT count(*) AS runs, count(*) FILTER (WHERE status = 'Succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'Failed') AS failed,
       avg(nullif(duration_ms, 0)) AS avg_duration_ms, min(nullif(duration_ms, 0)) AS min_duration_ms,
       max(nullif(duration_ms, 0)) AS max_duration_ms,
       coalesce(round(100.0 * count(*) FILTER (WHERE status = 'Succeeded') / nullif(count(*), 0), 1), 0)
           AS success_percent
FROM recent
"""
