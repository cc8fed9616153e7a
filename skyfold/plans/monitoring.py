"""Application monitoring: SQL hot spots, trace sampling, user sessions, error ratios, counters.

``host_cpu_windows`` runs as a stream over the counter table; the rest are
batch reports over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.stats import count_if
from skyfold.functions.text import clip
from skyfold.functions.time import bin_start
from skyfold.operators.windows import previous_in_order
from skyfold.session import prepare, run_folder
from skyfold.sources.tables import read_table, stream_table
from skyfold.streaming.runner import run_until_caught_up


def run_slowest_sql_statements(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    prepare(spark)
    deps = read_table(spark, data_dir, "app_dependencies").filter(
        (F.col("type") == "SQL") & F.col("data").isNotNull())
    per = deps.groupBy(F.col("data").alias("statement")).agg(
        F.count(F.lit(1)).alias("executions"), F.coalesce(F.sum("duration"), F.lit(0.0)).alias("total_duration"),
        count_if(F.col("success") == F.lit(False)).alias("failures"))
    per = per.withColumn("avg_duration", F.col("total_duration") / F.col("executions")).withColumn(
        "statement_preview", clip(F.col("statement"), 100, "..."))
    return per.orderBy(F.col("avg_duration").desc(), F.col("executions").desc(), F.col("statement").asc()).limit(k) \
        .select("statement", "statement_preview", "executions", "total_duration", "avg_duration", "failures")


def sampled_bucket(op: Column, buckets: int = 10_000) -> Column:
    """A stable bucket of an operation id in [0, buckets), from a 64-bit hash."""
    return F.pmod(F.xxhash64(op), F.lit(buckets))


def sample_traces(reqs: DataFrame, rate: float = 0.1, buckets: int = 10_000) -> DataFrame:
    """Whole operations kept at a fixed rate by a hash of the operation id; failed ones always.

    The per-operation failure flag is a partial aggregate; the kept operation
    ids are joined back to the requests (a key join that adaptive execution
    splits when one operation is very large).
    """
    by_hash = sampled_bucket(F.col("operation_id"), buckets) < F.lit(int(round(rate * buckets)))
    failed_ops = reqs.filter(F.col("success") == F.lit(False)).select("operation_id").distinct()
    kept_by_hash = reqs.filter(by_hash)
    kept_by_failure = reqs.filter(~by_hash).join(failed_ops, "operation_id", "left_semi")
    return kept_by_hash.unionByName(kept_by_failure).select(
        "id", "timestamp", "operation_id", "name", "success", "duration")


def run_sample_traces(spark: SparkSession, data_dir: str, rate: float = 0.1) -> DataFrame:
    prepare(spark)
    return sample_traces(read_table(spark, data_dir, "app_requests"), rate)


def user_sessions(reqs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user: a gap of more than gap_minutes between requests starts a new one.

    Two stages keep a very active user from landing in one task. First each
    input partition sessionizes its own rows (grouping by partition id and
    user spreads a hot user over all partitions). Those partial sessions are
    intervals; a second session window over them, whose gap is the interval's
    length plus the idle gap, merges intervals that are at most the idle gap
    apart. This equals sessionizing all rows at once: rows of one partial
    session are always in one session, and intervals are merged exactly when
    no gap wider than the idle gap separates them. Spark merges a window
    that starts exactly where the previous one ends, so a gap of exactly
    gap_minutes stays inside the session.
    """
    gap_us = gap_minutes * 60_000_000
    rows = reqs.filter(F.col("user_Id").isNotNull()).withColumn("_pid", F.spark_partition_id())
    local = rows.groupBy("_pid", "user_Id", F.session_window("timestamp", f"{gap_us} microseconds")).agg(
        F.min("timestamp").alias("_start"), F.max("timestamp").alias("_end"),
        F.count(F.lit(1)).alias("_n"), count_if(F.col("success") == F.lit(False)).alias("_failed"))
    span_us = F.unix_micros("_end") - F.unix_micros("_start") + F.lit(gap_us)
    dynamic_gap = F.concat(span_us.cast("string"), F.lit(" microseconds"))
    merged = local.groupBy("user_Id", F.session_window("_start", dynamic_gap)).agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_n").alias("requests"), F.sum("_failed").alias("failed"))
    return merged.select("user_Id", "session_start", "session_end", "requests", "failed")


def run_user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    prepare(spark)
    return user_sessions(read_table(spark, data_dir, "app_requests"), gap_minutes)


def run_server_error_ratio(spark: SparkSession, data_dir: str, step="5 minutes") -> DataFrame:
    prepare(spark)
    reqs = read_table(spark, data_dir, "app_requests")
    errors = count_if(F.trim("resultCode").startswith("5"))
    return reqs.groupBy(bin_start("timestamp", step).alias("bin")).agg(
        F.count(F.lit(1)).alias("requests"), errors.alias("server_errors")).withColumn(
        "error_percent", 100.0 * F.col("server_errors") / F.col("requests"))


# ---------------------------------------------------------------- counters

def restart_counter_rate(samples: DataFrame, step_seconds: int = 300) -> DataFrame:
    """Per-second increase of restart counters per window; a drop is a counter reset.

    The previous sample of each series comes from an exact position join
    rather than a per-series sort, so one very long series is not a hot task.
    """
    rows = samples.filter((F.col("ObjectName") == "K8SContainer") & (F.col("CounterName") == "restartCount")
                          & F.col("CounterValue").isNotNull()).select(
        F.lower("Computer").alias("computer"), F.col("InstanceName").alias("instance"), "TimeGenerated",
        "CounterValue")
    paired = previous_in_order(rows, ["computer", "instance"], ["TimeGenerated", "CounterValue"], ["CounterValue"])
    prev = F.col("previous_CounterValue")
    inc = F.when(F.col("CounterValue") < prev, F.col("CounterValue")).otherwise(F.col("CounterValue") - prev)
    steps = paired.filter(prev.isNotNull()).withColumn("increase", inc)
    return steps.groupBy("computer", "instance",
                         bin_start("TimeGenerated", f"{step_seconds} seconds").alias("window_start")).agg(
        (F.sum("increase") / F.lit(float(step_seconds))).alias("rate"))


def run_restart_counter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return restart_counter_rate(read_table(spark, data_dir, "perf_samples"))


HOST_WINDOW_SCHEMA = "computer string, window_end timestamp, total double, max_value double, min_value double, samples long"


def host_cpu_partials(samples: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Total CPU per host and tumbling window as parts that can be merged: sum, greatest, least and count."""
    cpu = samples.filter((F.col("ObjectName") == "Processor") & (F.col("CounterName") == "% Processor Time")
                         & (F.col("InstanceName") == "_Total"))
    return cpu.groupBy(F.lower("Computer").alias("computer"), F.window("TimeGenerated", size).alias("w")).agg(
        F.sum("CounterValue").alias("total"), F.max("CounterValue").alias("max_value"),
        F.min("CounterValue").alias("min_value"), F.count("CounterValue").alias("samples")).select(
        "computer", F.col("w.end").alias("window_end"), "total", "max_value", "min_value", "samples")


def merge_host_windows(parts: DataFrame) -> DataFrame:
    merged = parts.groupBy("computer", "window_end").agg(
        F.sum("total").alias("total"), F.max("max_value").alias("max_value"), F.min("min_value").alias("min_value"),
        F.sum("samples").alias("samples"))
    return merged.select("computer", "window_end", F.try_divide("total", "samples").alias("avg_value"), "max_value", "min_value", "samples")


def run_host_cpu_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the counter table as a stream, write each batch's partial windows, and merge them on read.

    No watermark is needed: a sample that comes hours late adds another part to its window.
    """
    prepare(spark)
    out = run_folder(spark, "host_cpu_windows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        host_cpu_partials(batch).write.mode("overwrite").parquet(f"{out}/parts/batch={batch_id}")

    run_until_caught_up(stream_table(spark, data_dir, "perf_samples"), "host_cpu_windows", f"{out}/checkpoint", handler=handle)
    return merge_host_windows(spark.read.schema(HOST_WINDOW_SCHEMA).parquet(f"{out}/parts/batch=*"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the reports return; the tests compare the Spark jobs with them.

SERVER_ERROR_RATIO_SQL = """
SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS bin,
       count(*) AS requests,
       count(*) FILTER (WHERE starts_with(trim(resultCode), '5')) AS server_errors,
       100.0 * count(*) FILTER (WHERE starts_with(trim(resultCode), '5')) / count(*) AS error_percent
FROM app_requests
GROUP BY 1
"""

USER_SESSIONS_SQL = """
WITH r AS (SELECT user_Id, "timestamp" AS t, success FROM app_requests WHERE user_Id IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
    FROM r WINDOW w AS (PARTITION BY user_Id ORDER BY t)),
numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY user_Id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged)
SELECT user_Id, min(t) AS session_start, max(t) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE success = false) AS failed
FROM numbered
GROUP BY user_Id, sid
"""

RESTART_COUNTER_RATE_SQL = """
WITH s AS (
    SELECT lower(Computer) AS computer, InstanceName AS instance, TimeGenerated AS t, CounterValue AS v
    FROM perf_samples
    WHERE ObjectName = 'K8SContainer' AND CounterName = 'restartCount' AND CounterValue IS NOT NULL),
p AS (SELECT *, lag(v) OVER (PARTITION BY computer, instance ORDER BY t, v) AS pv FROM s)
SELECT computer, instance, to_timestamp(floor(epoch(t) / 300) * 300) AS window_start,
       sum(CASE WHEN v < pv THEN v ELSE v - pv END) / 300.0 AS rate
FROM p WHERE pv IS NOT NULL
GROUP BY 1, 2, 3
"""

SLOWEST_SQL_STATEMENTS_SQL = """
SELECT data AS statement,
       CASE WHEN length(data) > 100 THEN substr(data, 1, 100) || '...' ELSE data END AS statement_preview,
       count(*) AS executions,
       coalesce(sum(duration), 0) AS total_duration,
       coalesce(sum(duration), 0) / count(*) AS avg_duration,
       count(*) FILTER (WHERE success = false) AS failures
FROM app_dependencies
WHERE type = 'SQL' AND data IS NOT NULL
GROUP BY data
ORDER BY avg_duration DESC, executions DESC, statement
LIMIT 10
"""

HOST_CPU_WINDOWS_SQL = """
SELECT lower(Computer) AS computer, to_timestamp(floor(epoch(TimeGenerated) / 300) * 300 + 300) AS window_end,
       avg(CounterValue) AS avg_value, max(CounterValue) AS max_value, min(CounterValue) AS min_value,
       count(CounterValue) AS samples
FROM perf_samples
WHERE ObjectName = 'Processor' AND CounterName = '% Processor Time' AND InstanceName = '_Total'
GROUP BY 1, 2
"""
