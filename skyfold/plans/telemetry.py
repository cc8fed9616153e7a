"""Application and host telemetry: request, dependency, log and counter reports.

Most reports look back a fixed span from ``as_of`` (by default the newest
time in the table). The bound is resolved first and applied as a literal
filter, so it reaches the Parquet scan and only the recent row groups are
read. Percentiles are exact discrete percentiles over groups that the look
back keeps small; whole-table percentiles use the approximate sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.functions.stats import approx_pctl, count_if
from skyfold.functions.text import url_path
from skyfold.functions.time import bin_start, since, span_micros
from skyfold.operators.joins import join_null_safe
from skyfold.operators.windows import order_statistics
from skyfold.session import prepare
from skyfold.sources.tables import read_table


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_requests")


def dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_dependencies")


def logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "app_logs")


def counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "perf_samples")


def status_code(c: str = "resultCode") -> Column:
    """Result code text as an integer; null when it is not one."""
    return F.trim(F.col(c)).try_cast("int")


def failed(c: str = "success") -> Column:
    """success is false (a null success is not a failure)."""
    return F.coalesce(~F.col(c), F.lit(False))


# ---------------------------------------------------------------- requests

def with_percentiles(stats: DataFrame, rows: DataFrame, by: list[str], x: str,
                     fractions: dict[str, float]) -> DataFrame:
    """Attach exact percentiles of x (smallest value with at least p of the values <= it) per group."""
    return join_null_safe(stats, order_statistics(rows, by, x, fractions), by, "left")


def endpoint_latency(rows: DataFrame, k: int = 20, min_count: int = 0) -> DataFrame:
    stats = rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("requests"),
        (100.0 * count_if(failed()) / F.count(F.lit(1))).alias("error_percent"),
    ).filter(F.col("requests") > min_count)
    stats = with_percentiles(stats, rows, ["name"], "duration", {"p50": 0.5, "p95": 0.95, "p99": 0.99}).select(
        "name", "requests", "p50", "p95", "p99", "error_percent")
    order = [F.col("p95").desc_nulls_last(), F.col("name").asc_nulls_first()]
    top = stats.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def run_endpoint_latency(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour",
                         k: int = 20, min_count: int = 0) -> DataFrame:
    prepare(spark)
    return endpoint_latency(since(requests(spark, data_dir), "timestamp", lookback, as_of), k, min_count)


def run_error_trend(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours",
                    step="5 minutes") -> DataFrame:
    prepare(spark)
    rows = since(requests(spark, data_dir), "timestamp", lookback, as_of).filter(failed())
    return rows.groupBy(bin_start("timestamp", step).alias("bin"), "resultCode").agg(
        F.count(F.lit(1)).alias("failures"))


def traffic_summary(rows: DataFrame, step="5 minutes") -> DataFrame:
    errors = count_if((status_code() >= 500) | failed())
    binned = rows.withColumn("bin", bin_start("timestamp", step))
    stats = binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("requests"), errors.alias("errors"),
        (100.0 * errors / F.count(F.lit(1))).alias("error_percent"),
        F.avg("duration").alias("avg_duration"))
    return with_percentiles(stats, binned, ["bin"], "duration", {"p95_duration": 0.95})


def run_traffic_summary(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour") -> DataFrame:
    prepare(spark)
    return traffic_summary(since(requests(spark, data_dir), "timestamp", lookback, as_of))


def run_availability_by_endpoint(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours") -> DataFrame:
    prepare(spark)
    rows = since(requests(spark, data_dir), "timestamp", lookback, as_of)
    return rows.groupBy("name").agg(
        F.count(F.lit(1)).alias("requests"), count_if(F.col("success")).alias("succeeded"),
    ).withColumn("availability", F.round(100.0 * F.col("succeeded") / F.col("requests"), 2))


def run_http_errors(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours", k: int = 20) -> DataFrame:
    prepare(spark)
    rows = since(requests(spark, data_dir), "timestamp", lookback, as_of).filter(status_code() >= 400)
    out = rows.groupBy("resultCode", url_path("url").alias("path")).agg(F.count(F.lit(1)).alias("requests"))
    return out.orderBy(F.col("requests").desc(), F.col("resultCode").asc_nulls_first(),
                       F.col("path").asc_nulls_first()).limit(k)


def slow_paths(rows: DataFrame, min_ms: float | None = None, k: int | None = None) -> DataFrame:
    rows = rows.filter(F.col("duration").isNotNull())
    if min_ms is not None:
        rows = rows.filter(F.col("duration") > min_ms)
    out = rows.groupBy("name").agg(F.count(F.lit(1)).alias("requests"), F.avg("duration").alias("avg_duration"))
    out = with_percentiles(out, rows, ["name"], "duration", {"p95": 0.95, "p99": 0.99})
    if k is not None:
        out = out.orderBy(F.col("avg_duration").desc(), F.col("name").asc_nulls_first()).limit(k)
    return out


def run_slow_paths(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour",
                   min_ms: float | None = 1000, k: int | None = 10) -> DataFrame:
    prepare(spark)
    return slow_paths(since(requests(spark, data_dir), "timestamp", lookback, as_of), min_ms, k)


def run_failed_requests(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour") -> DataFrame:
    prepare(spark)
    rows = since(requests(spark, data_dir), "timestamp", lookback, as_of).filter(failed())
    return rows.select("id", "timestamp", "name", "url", "resultCode", "duration", "cloud_RoleName",
                       "operation_id").orderBy(F.col("timestamp").desc(), "id")


def run_slow_requests(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour",
                      min_ms: float = 2000) -> DataFrame:
    prepare(spark)
    rows = since(requests(spark, data_dir), "timestamp", lookback, as_of).filter(F.col("duration") > min_ms)
    return rows.select("id", "timestamp", "name", "url", "duration", "resultCode") \
        .orderBy(F.col("duration").desc(), "id")


# ---------------------------------------------------------------- dependencies

def run_dependency_latency(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour",
                           min_calls: int = 10) -> DataFrame:
    prepare(spark)
    rows = since(dependencies(spark, data_dir), "timestamp", lookback, as_of)
    keys = ["target", "name", "type"]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"), F.avg("duration").alias("avg_duration"),
        (100.0 * count_if(failed()) / F.count(F.lit(1))).alias("failure_percent"),
    ).filter(F.col("calls") > min_calls)
    return with_percentiles(stats, rows, keys, "duration", {"p95_duration": 0.95}).select(
        *keys, "calls", "avg_duration", "p95_duration", "failure_percent")


def run_dependency_failures(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour") -> DataFrame:
    prepare(spark)
    rows = since(dependencies(spark, data_dir), "timestamp", lookback, as_of).filter(failed())
    return rows.groupBy("target", "type").agg(F.count(F.lit(1)).alias("failures"),
                                              F.avg("duration").alias("avg_duration"))


def tenant_usage(reqs: DataFrame, deps: DataFrame) -> DataFrame:
    """Calls, failures and time of each backing service per tenant, through the operation that made the call.

    Calls are summed per operation before they meet its tenant, that of its first request that names one.
    """
    calls = deps.groupBy("operation_id", "type", "target").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("success")).alias("failed"), F.sum("duration").alias("total_ms"))
    tenant = F.col("customDimensions")["tenant"]
    tenants = reqs.filter(tenant.isNotNull()).groupBy("operation_id").agg(F.min_by(tenant, F.struct("timestamp", "id")).alias("tenant"))
    return calls.join(tenants, "operation_id", "left").groupBy("tenant", "type", "target").agg(
        F.sum("calls").alias("calls"), F.sum("failed").alias("failed"), F.coalesce(F.sum("total_ms"), F.lit(0.0)).alias("total_ms"))


def run_tenant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage of every tenant, the costliest first."""
    prepare(spark)
    return tenant_usage(requests(spark, data_dir), dependencies(spark, data_dir)).orderBy(F.col("total_ms").desc(), "tenant", "type", "target")


def service_map(reqs: DataFrame, deps: DataFrame) -> DataFrame:
    """Caller -> target edges; operations counts ids that also appear among requests.

    Requests are reduced to their distinct operation ids before the join, so
    the join adds one flag per dependency row and never multiplies rows.
    """
    ops = reqs.select("operation_id").distinct().withColumn("_has_request", F.lit(True))
    linked = deps.join(ops, "operation_id", "left")
    return linked.groupBy(F.col("cloud_RoleName").alias("caller"), "target", "type").agg(
        F.count(F.lit(1)).alias("calls"), count_if(failed()).alias("failed"),
        F.avg("duration").alias("avg_duration"),
        F.count_distinct(F.when(F.col("_has_request"), F.col("operation_id"))).alias("operations"))


def run_service_map(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return service_map(requests(spark, data_dir), dependencies(spark, data_dir))


# ---------------------------------------------------------------- latency statistics

SUCCESS_CODES = ["200", "201", "204"]


def order_stat(df: DataFrame, by: list[str], x: str, fractions: dict[str, float]) -> DataFrame:
    """Per group, the value at 0-based position min(floor(n * p), n - 1) of the sorted x."""
    return order_statistics(df, by, x, fractions, rule="floor")


def latency_stats(reqs: DataFrame) -> DataFrame:
    ok = reqs.filter(F.col("resultCode").isin(SUCCESS_CODES) & F.coalesce(F.col("success"), F.lit(False))
                     & F.col("duration").isNotNull()).select("cloud_RoleName", "duration")
    per_role = ok.groupBy("cloud_RoleName").agg(
        F.count(F.lit(1)).alias("n"), F.min("duration").alias("min"), F.avg("duration").alias("mean"),
        F.max("duration").alias("max"), F.stddev_samp("duration").alias("stdev"))
    picks = order_stat(ok, ["cloud_RoleName"], "duration", {"median": 0.5, "p95": 0.95, "p99": 0.99}) \
        .withColumnRenamed("cloud_RoleName", "_role")
    stats = per_role.join(picks, F.col("cloud_RoleName").eqNullSafe(F.col("_role")), "left").drop("_role") \
        .withColumnRenamed("cloud_RoleName", "_role")
    overall = order_stat(ok, [], "duration", {"p95_all": 0.95})
    roles = reqs.select("cloud_RoleName").distinct()
    full = roles.join(stats, F.col("cloud_RoleName").eqNullSafe(F.col("_role")), "left").drop("_role")
    zero = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in ["min", "mean", "median", "p95", "p99", "max"]}
    full = full.withColumns(zero).withColumn("n", F.coalesce("n", F.lit(0)).cast("long")) \
        .withColumn("stdev", F.when(F.col("n") == 0, F.lit(0.0)).otherwise(F.col("stdev")))
    # overall is a one-row aggregate, so this cross join only appends its column.
    return full.crossJoin(F.broadcast(overall)).withColumn(
        "p95_overhead_percent", F.try_divide(100.0 * (F.col("p95") - F.col("p95_all")), F.col("p95_all"))
    ).select("cloud_RoleName", "n", "min", "mean", "median", "p95", "p99", "max", "stdev", "p95_overhead_percent")


def run_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return latency_stats(requests(spark, data_dir))


# ---------------------------------------------------------------- histograms

# Upper bounds (seconds) of the request duration histogram.
DURATION_BOUNDS = [0.01, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5]


def duration_histogram(reqs: DataFrame, bounds: list[float] = DURATION_BOUNDS) -> DataFrame:
    """Cumulative buckets per method, endpoint and status: one aggregate, then one row per bound."""
    parts = F.split(F.col("name"), " ", 2)
    secs = F.col("duration") / 1000.0
    grouped = reqs.groupBy(F.get(parts, 0).alias("method"), F.get(parts, 1).alias("endpoint"),
                           F.col("resultCode").alias("status")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(secs), F.lit(0.0)).alias("duration_sum_s"),
        *[count_if(secs <= b).alias(f"_b{i}") for i, b in enumerate(bounds)])
    buckets = [F.struct(F.lit(str(float(b))).alias("le"), F.col(f"_b{i}").alias("bucket_count"))
               for i, b in enumerate(bounds)]
    buckets.append(F.struct(F.lit("+Inf").alias("le"), F.col("requests").alias("bucket_count")))
    return grouped.select("method", "endpoint", "status", F.inline(F.array(*buckets)), "requests", "duration_sum_s")


def run_request_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return duration_histogram(requests(spark, data_dir))


def histogram_quantile(hist: DataFrame, q: float = 0.99, last_bound: float = 5.0) -> DataFrame:
    """Interpolated quantile from cumulative buckets (a handful of rows per group)."""
    g = ["method", "endpoint", "status"]
    le = F.when(F.col("le") == "+Inf", F.lit(float("inf"))).otherwise(F.col("le").cast("double"))
    w = Window.partitionBy(*g).orderBy("_le")
    h = hist.withColumn("_le", le).withColumns({
        "_b0": F.coalesce(F.lag("_le").over(w), F.lit(0.0)),
        "_c0": F.coalesce(F.lag("bucket_count").over(w), F.lit(0)),
        "_total": F.max(F.when(F.col("le") == "+Inf", F.col("bucket_count"))).over(Window.partitionBy(*g)),
    }).withColumn("_rank", F.lit(q) * F.col("_total"))
    first = h.filter(F.col("bucket_count") >= F.col("_rank")).groupBy(*g).agg(
        F.min_by(F.struct("_le", "_b0", "_c0", "bucket_count", "_rank", "_total"), "_le").alias("_hit"))
    hit = F.col("_hit")
    value = F.when(hit["_total"] == 0, F.lit(None).cast("double")) \
        .when(hit["_le"] == float("inf"), F.lit(last_bound)) \
        .otherwise(hit["_b0"] + (hit["_le"] - hit["_b0"]) * (hit["_rank"] - hit["_c0"])
                   / (hit["bucket_count"] - hit["_c0"]))
    return first.select(*g, value.alias("quantile_s"))


def run_histogram_quantile(spark: SparkSession, data_dir: str, q: float = 0.99) -> DataFrame:
    prepare(spark)
    return histogram_quantile(duration_histogram(requests(spark, data_dir)), q)


# ---------------------------------------------------------------- anomalies and sketches

def hourly_anomalies(reqs: DataFrame, weeks_days: int = 7, z_limit: float = 3.0) -> DataFrame:
    """Hours whose request count is more than z_limit sample deviations from the same hour on the 7 prior days.

    No dense hour grid is built: each observed count is sent forward to the
    7 hours that use it as a baseline value, and one aggregation gathers, per
    service and hour, its own count and the 7 baseline values (absent = 0).
    Hours where all 8 values are 0 can never qualify, so they need no row.
    """
    hour = bin_start("timestamp", "1 hour")
    counts = reqs.groupBy("cloud_RoleName", hour.alias("hour")).agg(F.count(F.lit(1)).alias("c"))
    bounds = reqs.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi")).first()
    if bounds["lo"] is None:
        return counts.limit(0)
    lags = F.sequence(F.lit(0), F.lit(weeks_days))
    spread = counts.select("cloud_RoleName", "c", F.explode(lags).alias("k"), "hour").withColumn(
        "target", F.col("hour") + F.make_dt_interval(days=F.col("k")))
    first_ok = bounds["lo"] + dt.timedelta(days=weeks_days)
    spread = spread.filter((F.col("target") >= F.lit(first_ok)) & (F.col("target") <= F.lit(bounds["hi"])))
    agg = spread.groupBy("cloud_RoleName", F.col("target").alias("hour")).agg(
        F.sum(F.when(F.col("k") == 0, F.col("c")).otherwise(0)).cast("long").alias("requests"),
        *[F.sum(F.when(F.col("k") == i, F.col("c")).otherwise(0)).cast("double").alias(f"_b{i}")
          for i in range(1, weeks_days + 1)])
    base = [F.col(f"_b{i}") for i in range(1, weeks_days + 1)]
    mean = sum(base[1:], base[0]) / weeks_days
    var = sum([(b - mean) * (b - mean) for b in base[1:]], (base[0] - mean) * (base[0] - mean)) / (weeks_days - 1)
    out = agg.withColumn("baseline_mean", mean).withColumn("baseline_stdev", F.sqrt(var)) \
        .withColumn("z", (F.col("requests") - F.col("baseline_mean")) / F.col("baseline_stdev"))
    return out.filter((F.col("baseline_stdev") > 0) & (F.abs("z") > z_limit)).select(
        "cloud_RoleName", "hour", "requests", "baseline_mean", "baseline_stdev", "z")


def run_request_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return hourly_anomalies(requests(spark, data_dir))


def run_approx_endpoint_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    prepare(spark)
    return requests(spark, data_dir).groupBy("name").agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("user_Id", rsd).alias("users"))


def run_approx_latency_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    prepare(spark)
    rows = requests(spark, data_dir).filter(F.col("duration").isNotNull())
    return rows.groupBy("name", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        *[approx_pctl("duration", p, accuracy).alias(n) for n, p in [("p50", 0.5), ("p95", 0.95), ("p99", 0.99)]])


# ---------------------------------------------------------------- logs

def normalize_logs(raw: DataFrame) -> DataFrame:
    """One spelling per level, trimmed messages (tabs as spaces), lower-case hosts, repeats dropped."""
    lvl = F.upper(F.trim("Level"))
    level = F.when(lvl.isNull() | (lvl == ""), "UNKNOWN").when(lvl == "WARNING", "WARN").otherwise(lvl)
    message = F.regexp_replace(F.regexp_replace(F.col("Message"), "\t", " "), r"^\s+|\s+$", "")
    return raw.dropDuplicates().select(
        "TimeGenerated", F.lower("Host").alias("host"), "Source", level.alias("level"),
        F.coalesce(message, F.lit("")).alias("message"), "ExceptionType", "OuterMessage", "operation_id")


def run_normalize_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return normalize_logs(logs(spark, data_dir))


def run_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return normalize_logs(logs(spark, data_dir)).groupBy(
        bin_start("TimeGenerated", "1 hour").alias("bin"), "Source", "level").agg(F.count(F.lit(1)).alias("lines"))


def run_top_exceptions(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours", k: int = 10) -> DataFrame:
    prepare(spark)
    rows = since(logs(spark, data_dir), "TimeGenerated", lookback, as_of).filter(F.col("ExceptionType").isNotNull())
    out = rows.groupBy("ExceptionType", "OuterMessage").agg(
        F.count(F.lit(1)).alias("occurrences"), F.any_value("operation_id", True).alias("sample_operation_id"))
    return out.orderBy(F.col("occurrences").desc(), F.col("ExceptionType").asc_nulls_first(),
                       F.col("OuterMessage").asc_nulls_first()).limit(k)


# Tables counted by log_volume and the time column of each.
TELEMETRY_TABLES = {
    "app_requests": "timestamp", "app_dependencies": "timestamp", "app_logs": "TimeGenerated",
    "perf_samples": "TimeGenerated", "signins": "TimeGenerated", "activity_log": "TimeGenerated",
    "net_flows": "TimeGenerated",
}


def run_log_volume(spark: SparkSession, data_dir: str, step=None, k: int = 10) -> DataFrame:
    """Rows per table (or per table and bin); only the time column of each table is read."""
    prepare(spark)
    parts = [read_table(spark, data_dir, t).select(F.lit(t).alias("table_name"), F.col(ts).alias("_ts"))
             for t, ts in TELEMETRY_TABLES.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    keys = ["table_name"] if step is None else ["table_name", bin_start("_ts", step).alias("bin")]
    out = union.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return out.orderBy(F.col("rows").desc(), "table_name").limit(k)


# ---------------------------------------------------------------- host counters

def counter(rows: DataFrame, obj: str, name: str) -> DataFrame:
    return rows.filter((F.col("ObjectName") == obj) & (F.col("CounterName") == name))


def run_cpu_by_host(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour", step="5 minutes") -> DataFrame:
    prepare(spark)
    rows = counter(since(counters(spark, data_dir), "TimeGenerated", lookback, as_of), "Processor", "% Processor Time")
    rows = rows.filter((F.col("InstanceName") == "_Total") & F.col("CounterValue").isNotNull())
    return rows.groupBy(F.lower("Computer").alias("computer"), bin_start("TimeGenerated", step).alias("bin")).agg(
        F.avg("CounterValue").alias("avg_cpu"))


def run_low_disk(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour", below: float = 20) -> DataFrame:
    prepare(spark)
    rows = counter(since(counters(spark, data_dir), "TimeGenerated", lookback, as_of), "LogicalDisk", "% Free Space")
    rows = rows.filter(~F.col("InstanceName").isin("_Total", "HarddiskVolume1") & F.col("CounterValue").isNotNull())
    return rows.groupBy(F.lower("Computer").alias("computer"), "InstanceName").agg(
        F.avg("CounterValue").alias("avg_free")).filter(F.col("avg_free") < below)


def run_pod_restarts(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour",
                     namespace: str | None = None) -> DataFrame:
    prepare(spark)
    rows = counter(since(counters(spark, data_dir), "TimeGenerated", lookback, as_of), "K8SContainer", "restartCount")
    parts = F.split("InstanceName", "/")
    rows = rows.select(F.get(parts, 0).alias("namespace"), F.get(parts, 1).alias("pod"),
                       F.get(parts, 2).alias("container"), "CounterValue")
    if namespace is not None:
        rows = rows.filter(F.col("namespace") == namespace)
    return rows.groupBy("namespace", "pod", "container").agg(F.sum("CounterValue").alias("restarts")) \
        .filter(F.col("restarts") > 0)


def sliding_evaluations(rows: DataFrame, ts: str, size="5 minutes", every="1 minute") -> DataFrame:
    """Each row once per evaluation time t (a multiple of ``every``) with t - size < ts <= t."""
    size_us, every_us = span_micros(size), span_micros(every)
    n = size_us // every_us
    us = F.unix_micros(F.col(ts))
    first = F.ceil(us / F.lit(every_us)).cast("long") * F.lit(every_us)
    return rows.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).withColumn(
        "eval_time", F.timestamp_micros(first + F.col("_k") * F.lit(every_us))).drop("_k")


def metric_alerts(samples: DataFrame, threshold: float = 80.0, size="5 minutes", every="1 minute",
                  aggregation: str = "average") -> DataFrame:
    rows = sliding_evaluations(samples, "TimeGenerated", size, every)
    agg = {"average": F.avg("CounterValue"), "total": F.sum("CounterValue"),
           "count": F.count("CounterValue").cast("double")}[aggregation]
    return rows.groupBy("computer", "eval_time").agg(agg.alias("avg_value"), F.count(F.lit(1)).alias("samples")) \
        .filter(F.col("avg_value") > threshold)


def run_metric_alerts(spark: SparkSession, data_dir: str, threshold: float = 80.0) -> DataFrame:
    prepare(spark)
    rows = counter(counters(spark, data_dir), "Processor", "% Processor Time").filter(
        (F.col("InstanceName") == "_Total") & F.col("CounterValue").isNotNull()
    ).select(F.lower("Computer").alias("computer"), "TimeGenerated", "CounterValue")
    return metric_alerts(rows, threshold)


def log_alerts(reqs: DataFrame, log_rows: DataFrame, activity: DataFrame, error_pct: float = 5,
               p95_ms: float = 2000, error_lines: int = 10, failed_deploys: int = 5) -> DataFrame:
    """Fired alert windows of four scheduled rules, stacked."""
    five = span_micros("5 minutes")
    binned = reqs.withColumn("window_start", bin_start("timestamp", "5 minutes"))
    r = binned.groupBy("window_start").agg((100.0 * count_if(failed()) / F.count(F.lit(1))).alias("error_percent"))
    r = with_percentiles(r, binned, ["window_start"], "duration", {"p95_latency": 0.95})
    err = r.filter(F.col("error_percent") > error_pct).select(
        F.lit("error_percent").alias("rule"), "window_start", F.col("error_percent").alias("value"))
    lat = r.filter(F.col("p95_latency") > p95_ms).select(
        F.lit("p95_latency").alias("rule"), "window_start", F.col("p95_latency").alias("value"))
    lines = log_rows.filter(F.upper(F.trim("Level")) == "ERROR").groupBy(
        bin_start("TimeGenerated", "5 minutes").alias("window_start")).agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") > error_lines).select(F.lit("error_lines").alias("rule"), "window_start",
                                                 F.col("n").cast("double").alias("value"))
    deploys = activity.filter((F.lower("OperationNameValue") == "microsoft.resources/deployments/write")
                              & (F.col("ActivityStatusValue") == "Failure"))
    # Windows of 15 minutes starting every 5: each row belongs to the 3 windows
    # whose start is its own 5-minute bin or one of the two before it.
    spread = deploys.select(bin_start("TimeGenerated", "5 minutes").alias("_b"),
                            F.explode(F.sequence(F.lit(0), F.lit(2))).alias("_k")).select(
        F.timestamp_micros(F.unix_micros("_b") - F.col("_k") * F.lit(five)).alias("window_start"))
    dep = spread.groupBy("window_start").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > failed_deploys) \
        .select(F.lit("failed_deployments").alias("rule"), "window_start", F.col("n").cast("double").alias("value"))
    out = err.unionByName(lat).unionByName(lines).unionByName(dep)
    minutes = F.when(F.col("rule") == "failed_deployments", 15).otherwise(5)
    return out.select("rule", "window_start",
                      (F.col("window_start") + F.make_dt_interval(mins=minutes)).alias("window_end"), "value")


def run_log_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return log_alerts(requests(spark, data_dir), logs(spark, data_dir), read_table(spark, data_dir, "activity_log"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the report returns; the tests compare the Spark job with it.

LATENCY_STATS_SQL = """
WITH ok AS (
    SELECT cloud_RoleName, duration FROM app_requests
    WHERE resultCode IN ('200', '201', '204') AND success AND duration IS NOT NULL),
ranked AS (
    SELECT cloud_RoleName, duration,
           row_number() OVER (PARTITION BY cloud_RoleName ORDER BY duration) - 1 AS pos,
           count(*) OVER (PARTITION BY cloud_RoleName) AS cnt
    FROM ok),
stats AS (
    SELECT cloud_RoleName, count(*) AS n, min(duration) AS mn, avg(duration) AS mean, max(duration) AS mx,
           stddev_samp(duration) AS stdev,
           max(duration) FILTER (WHERE pos = least(floor(cnt * 0.5), cnt - 1)) AS median,
           max(duration) FILTER (WHERE pos = least(floor(cnt * 0.95), cnt - 1)) AS p95,
           max(duration) FILTER (WHERE pos = least(floor(cnt * 0.99), cnt - 1)) AS p99
    FROM ranked GROUP BY cloud_RoleName),
overall AS (
    SELECT max(duration) AS p95_all FROM (
        SELECT duration, row_number() OVER (ORDER BY duration) - 1 AS pos, count(*) OVER () AS cnt FROM ok)
    WHERE pos = least(floor(cnt * 0.95), cnt - 1)),
roles AS (SELECT DISTINCT cloud_RoleName FROM app_requests)
SELECT r.cloud_RoleName, coalesce(s.n, 0) AS n, coalesce(s.mn, 0) AS "min", coalesce(s.mean, 0) AS mean,
       coalesce(s.median, 0) AS median, coalesce(s.p95, 0) AS p95, coalesce(s.p99, 0) AS p99,
       coalesce(s.mx, 0) AS "max", CASE WHEN coalesce(s.n, 0) = 0 THEN 0 ELSE s.stdev END AS stdev,
       100 * (coalesce(s.p95, 0) - o.p95_all) / o.p95_all AS p95_overhead_percent
FROM roles r LEFT JOIN stats s ON r.cloud_RoleName IS NOT DISTINCT FROM s.cloud_RoleName, overall o
"""

ERROR_TREND_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_requests)
SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS bin, resultCode, count(*) AS failures
FROM app_requests, bound
WHERE "timestamp" > bound.m - INTERVAL 24 HOUR AND "timestamp" <= bound.m AND success = false
GROUP BY 1, 2
"""

AVAILABILITY_BY_ENDPOINT_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_requests)
SELECT name, count(*) AS requests, count(*) FILTER (WHERE success) AS succeeded,
       round(100.0 * count(*) FILTER (WHERE success) / count(*), 2) AS availability
FROM app_requests, bound
WHERE "timestamp" > bound.m - INTERVAL 24 HOUR AND "timestamp" <= bound.m
GROUP BY 1
"""

FAILED_REQUESTS_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_requests)
SELECT id, "timestamp", name, url, resultCode, duration, cloud_RoleName, operation_id
FROM app_requests, bound
WHERE "timestamp" > bound.m - INTERVAL 1 HOUR AND "timestamp" <= bound.m AND success = false
"""

SLOW_REQUESTS_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_requests)
SELECT id, "timestamp", name, url, duration, resultCode
FROM app_requests, bound
WHERE "timestamp" > bound.m - INTERVAL 1 HOUR AND "timestamp" <= bound.m AND duration > 2000
"""

DEPENDENCY_FAILURES_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_dependencies)
SELECT target, type, count(*) AS failures, avg(duration) AS avg_duration
FROM app_dependencies, bound
WHERE "timestamp" > bound.m - INTERVAL 1 HOUR AND "timestamp" <= bound.m AND success = false
GROUP BY 1, 2
"""

CPU_BY_HOST_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM perf_samples)
SELECT lower(Computer) AS computer, to_timestamp(floor(epoch(TimeGenerated) / 300) * 300) AS bin,
       avg(CounterValue) AS avg_cpu
FROM perf_samples, bound
WHERE TimeGenerated > bound.m - INTERVAL 1 HOUR AND TimeGenerated <= bound.m
  AND ObjectName = 'Processor' AND CounterName = '% Processor Time' AND InstanceName = '_Total'
GROUP BY 1, 2
HAVING count(CounterValue) > 0
"""

LOW_DISK_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM perf_samples)
SELECT lower(Computer) AS computer, InstanceName, avg(CounterValue) AS avg_free
FROM perf_samples, bound
WHERE TimeGenerated > bound.m - INTERVAL 1 HOUR AND TimeGenerated <= bound.m
  AND ObjectName = 'LogicalDisk' AND CounterName = '% Free Space'
  AND InstanceName <> '_Total' AND InstanceName <> 'HarddiskVolume1'
GROUP BY 1, 2
HAVING avg(CounterValue) < 20
"""

POD_RESTARTS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM perf_samples)
SELECT split_part(InstanceName, '/', 1) AS namespace, split_part(InstanceName, '/', 2) AS pod,
       split_part(InstanceName, '/', 3) AS container, sum(CounterValue) AS restarts
FROM perf_samples, bound
WHERE TimeGenerated > bound.m - INTERVAL 1 HOUR AND TimeGenerated <= bound.m
  AND ObjectName = 'K8SContainer' AND CounterName = 'restartCount'
GROUP BY 1, 2, 3
HAVING sum(CounterValue) > 0
"""

# pN below: the smallest value with at least N% of the non-null values <= it, i.e. the
# 1-based element ceil(n * N / 100) of the sorted values.

ENDPOINT_LATENCY_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_requests),
recent AS (SELECT r.* FROM app_requests r, bound WHERE "timestamp" > bound.m - INTERVAL 1 HOUR AND "timestamp" <= bound.m),
per AS (
    SELECT name, count(*) AS requests, list_sort(list(duration) FILTER (WHERE duration IS NOT NULL)) AS d,
           count(duration) AS n, 100.0 * count(*) FILTER (WHERE success = false) / count(*) AS error_percent
    FROM recent GROUP BY name),
pct AS (
    SELECT name, requests, error_percent,
           list_extract(d, CAST(greatest(ceil(n * 0.5), 1) AS BIGINT)) AS p50,
           list_extract(d, CAST(greatest(ceil(n * 0.95), 1) AS BIGINT)) AS p95,
           list_extract(d, CAST(greatest(ceil(n * 0.99), 1) AS BIGINT)) AS p99
    FROM per WHERE requests > 0)
SELECT name, requests, p50, p95, p99, error_percent,
       row_number() OVER (ORDER BY p95 DESC NULLS LAST, name ASC NULLS FIRST) AS rank
FROM pct
QUALIFY rank <= 20
"""

TRAFFIC_SUMMARY_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_requests),
recent AS (SELECT r.* FROM app_requests r, bound WHERE "timestamp" > bound.m - INTERVAL 1 HOUR AND "timestamp" <= bound.m),
per AS (
    SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS bin, count(*) AS requests,
           count(*) FILTER (WHERE TRY_CAST(trim(resultCode) AS INTEGER) >= 500 OR success = false) AS errors,
           avg(duration) AS avg_duration,
           list_sort(list(duration) FILTER (WHERE duration IS NOT NULL)) AS d, count(duration) AS n
    FROM recent GROUP BY 1)
SELECT bin, requests, errors, 100.0 * errors / requests AS error_percent, avg_duration,
       list_extract(d, CAST(greatest(ceil(n * 0.95), 1) AS BIGINT)) AS p95_duration
FROM per
"""

SLOW_PATHS_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_requests),
recent AS (SELECT r.* FROM app_requests r, bound
           WHERE "timestamp" > bound.m - INTERVAL 1 HOUR AND "timestamp" <= bound.m AND duration > 1000),
per AS (SELECT name, count(*) AS requests, avg(duration) AS avg_duration, list_sort(list(duration)) AS d,
               count(*) AS n FROM recent GROUP BY name)
SELECT name, requests, avg_duration,
       list_extract(d, CAST(greatest(ceil(n * 0.95), 1) AS BIGINT)) AS p95,
       list_extract(d, CAST(greatest(ceil(n * 0.99), 1) AS BIGINT)) AS p99
FROM per ORDER BY avg_duration DESC, name ASC NULLS FIRST LIMIT 10
"""

DEPENDENCY_LATENCY_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_dependencies),
recent AS (SELECT r.* FROM app_dependencies r, bound
           WHERE "timestamp" > bound.m - INTERVAL 1 HOUR AND "timestamp" <= bound.m),
per AS (
    SELECT target, name, type, count(*) AS calls, avg(duration) AS avg_duration,
           list_sort(list(duration) FILTER (WHERE duration IS NOT NULL)) AS d, count(duration) AS n,
           100.0 * count(*) FILTER (WHERE success = false) / count(*) AS failure_percent
    FROM recent GROUP BY 1, 2, 3)
SELECT target, name, type, calls, avg_duration,
       list_extract(d, CAST(greatest(ceil(n * 0.95), 1) AS BIGINT)) AS p95_duration, failure_percent
FROM per WHERE calls > 10
"""

TOP_EXCEPTIONS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM app_logs)
SELECT ExceptionType, OuterMessage, count(*) AS occurrences
FROM app_logs, bound
WHERE TimeGenerated > bound.m - INTERVAL 24 HOUR AND TimeGenerated <= bound.m AND ExceptionType IS NOT NULL
GROUP BY 1, 2
ORDER BY occurrences DESC, ExceptionType, OuterMessage NULLS FIRST
LIMIT 10
"""

SERVICE_MAP_SQL = """
WITH ops AS (SELECT DISTINCT operation_id FROM app_requests)
SELECT d.cloud_RoleName AS caller, d.target, d.type, count(*) AS calls,
       count(*) FILTER (WHERE d.success = false) AS failed, avg(d.duration) AS avg_duration,
       count(DISTINCT o.operation_id) AS operations
FROM app_dependencies d LEFT JOIN ops o ON o.operation_id = d.operation_id
GROUP BY 1, 2, 3
"""

LOG_VOLUME_SQL = """
SELECT table_name, count(*) AS rows FROM (
    SELECT 'app_requests' AS table_name FROM app_requests
    UNION ALL SELECT 'app_dependencies' FROM app_dependencies
    UNION ALL SELECT 'app_logs' FROM app_logs
    UNION ALL SELECT 'perf_samples' FROM perf_samples
    UNION ALL SELECT 'signins' FROM signins
    UNION ALL SELECT 'activity_log' FROM activity_log
    UNION ALL SELECT 'net_flows' FROM net_flows)
GROUP BY 1 ORDER BY rows DESC, table_name LIMIT 10
"""

NORMALIZE_LOG_LINES_SQL = """
SELECT TimeGenerated, lower(Host) AS host, Source,
       CASE WHEN upper(trim(Level)) IS NULL OR upper(trim(Level)) = '' THEN 'UNKNOWN'
            WHEN upper(trim(Level)) = 'WARNING' THEN 'WARN' ELSE upper(trim(Level)) END AS level,
       coalesce(regexp_replace(replace(Message, chr(9), ' '), '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'), '')
           AS message,
       ExceptionType, OuterMessage, operation_id
FROM (SELECT DISTINCT * FROM app_logs)
"""

LEVEL_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch(TimeGenerated) / 3600) * 3600) AS bin, Source, level, count(*) AS lines
FROM (""" + NORMALIZE_LOG_LINES_SQL + """) GROUP BY 1, 2, 3
"""

REQUEST_DURATION_HISTOGRAM_SQL = """
WITH r AS (
    SELECT CASE WHEN strpos(name, ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1) ELSE name END AS method,
           CASE WHEN strpos(name, ' ') > 0 THEN substr(name, strpos(name, ' ') + 1) END AS endpoint,
           resultCode AS status, duration
    FROM app_requests),
bounds AS (SELECT * FROM (VALUES ('0.01', 0.01), ('0.05', 0.05), ('0.1', 0.1), ('0.25', 0.25), ('0.5', 0.5),
                                 ('1.0', 1.0), ('2.5', 2.5), ('5.0', 5.0), ('+Inf', NULL)) AS t(le, bound))
SELECT method, endpoint, status, le,
       count(*) FILTER (WHERE bound IS NULL OR duration / 1000.0 <= bound) AS bucket_count,
       count(*) AS requests, coalesce(sum(duration / 1000.0), 0) AS duration_sum_s
FROM r CROSS JOIN bounds
GROUP BY method, endpoint, status, le
"""

HISTOGRAM_QUANTILE_SQL = """
WITH h AS (SELECT *, CASE WHEN le = '+Inf' THEN 'Infinity'::DOUBLE ELSE CAST(le AS DOUBLE) END AS lev
           FROM (""" + REQUEST_DURATION_HISTOGRAM_SQL + """)),
o AS (
    SELECT *, lag(lev) OVER w AS b0, lag(bucket_count) OVER w AS c0,
           max(CASE WHEN le = '+Inf' THEN bucket_count END) OVER (PARTITION BY method, endpoint, status) AS total
    FROM h WINDOW w AS (PARTITION BY method, endpoint, status ORDER BY lev)),
hit AS (
    SELECT * FROM o WHERE bucket_count >= 0.99 * total
    QUALIFY row_number() OVER (PARTITION BY method, endpoint, status ORDER BY lev) = 1)
SELECT method, endpoint, status,
       CASE WHEN total = 0 THEN NULL WHEN le = '+Inf' THEN 5.0
            ELSE coalesce(b0, 0) + (lev - coalesce(b0, 0)) * (0.99 * total - coalesce(c0, 0))
                 / (bucket_count - coalesce(c0, 0)) END AS quantile_s
FROM hit
"""

REQUEST_ANOMALIES_SQL = """
WITH hourly AS (SELECT cloud_RoleName, date_trunc('hour', "timestamp") AS hour, count(*) AS c
                FROM app_requests GROUP BY 1, 2),
bounds AS (SELECT min(hour) AS lo, max(hour) AS hi FROM hourly),
series AS (SELECT DISTINCT cloud_RoleName FROM app_requests),
hours AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM bounds),
dense AS (
    SELECT s.cloud_RoleName, h.hour, coalesce(hourly.c, 0) AS requests
    FROM series s CROSS JOIN hours h
    LEFT JOIN hourly ON hourly.cloud_RoleName IS NOT DISTINCT FROM s.cloud_RoleName AND hourly.hour = h.hour),
lagged AS (
    SELECT *, CAST(lag(requests, 24) OVER w AS DOUBLE) AS b1, CAST(lag(requests, 48) OVER w AS DOUBLE) AS b2,
           CAST(lag(requests, 72) OVER w AS DOUBLE) AS b3, CAST(lag(requests, 96) OVER w AS DOUBLE) AS b4,
           CAST(lag(requests, 120) OVER w AS DOUBLE) AS b5, CAST(lag(requests, 144) OVER w AS DOUBLE) AS b6,
           CAST(lag(requests, 168) OVER w AS DOUBLE) AS b7
    FROM dense WINDOW w AS (PARTITION BY cloud_RoleName ORDER BY hour)),
m AS (SELECT *, (b1 + b2 + b3 + b4 + b5 + b6 + b7) / 7 AS baseline_mean FROM lagged WHERE b7 IS NOT NULL),
s AS (
    SELECT *, sqrt(((b1 - baseline_mean) * (b1 - baseline_mean) + (b2 - baseline_mean) * (b2 - baseline_mean)
                    + (b3 - baseline_mean) * (b3 - baseline_mean) + (b4 - baseline_mean) * (b4 - baseline_mean)
                    + (b5 - baseline_mean) * (b5 - baseline_mean) + (b6 - baseline_mean) * (b6 - baseline_mean)
                    + (b7 - baseline_mean) * (b7 - baseline_mean)) / 6) AS baseline_stdev
    FROM m)
SELECT cloud_RoleName, hour, requests, baseline_mean, baseline_stdev, (requests - baseline_mean) / baseline_stdev AS z
FROM s WHERE baseline_stdev > 0 AND abs((requests - baseline_mean) / baseline_stdev) > 3
"""

METRIC_ALERTS_SQL = """
WITH s AS (
    SELECT lower(Computer) AS computer, TimeGenerated, CounterValue FROM perf_samples
    WHERE ObjectName = 'Processor' AND CounterName = '% Processor Time' AND InstanceName = '_Total'
      AND CounterValue IS NOT NULL),
e AS (SELECT *, unnest([0, 1, 2, 3, 4]) AS k FROM s)
SELECT computer, to_timestamp(ceil(epoch(TimeGenerated) / 60) * 60 + k * 60) AS eval_time,
       avg(CounterValue) AS avg_value, count(*) AS samples
FROM e GROUP BY 1, 2
HAVING avg(CounterValue) > 80
"""

LOG_ALERTS_SQL = """
WITH r AS (
    SELECT to_timestamp(floor(epoch("timestamp") / 300) * 300) AS window_start,
           100.0 * count(*) FILTER (WHERE success = false) / count(*) AS error_percent,
           list_sort(list(duration) FILTER (WHERE duration IS NOT NULL)) AS d, count(duration) AS n
    FROM app_requests GROUP BY 1),
p AS (SELECT *, list_extract(d, CAST(greatest(ceil(n * 0.95), 1) AS BIGINT)) AS p95 FROM r),
lines AS (
    SELECT to_timestamp(floor(epoch(TimeGenerated) / 300) * 300) AS window_start, count(*) AS c
    FROM app_logs WHERE upper(trim(Level)) = 'ERROR' GROUP BY 1),
deploys AS (
    SELECT to_timestamp(floor(epoch(TimeGenerated) / 300) * 300 - k * 300) AS window_start, count(*) AS c
    FROM (SELECT *, unnest([0, 1, 2]) AS k FROM activity_log
          WHERE lower(OperationNameValue) = 'microsoft.resources/deployments/write' AND ActivityStatusValue = 'Failure')
    GROUP BY 1)
SELECT 'error_percent' AS rule, window_start, window_start + INTERVAL 5 MINUTE AS window_end, error_percent AS value
FROM p WHERE error_percent > 5
UNION ALL
SELECT 'p95_latency', window_start, window_start + INTERVAL 5 MINUTE, p95 FROM p WHERE p95 > 2000
UNION ALL
SELECT 'error_lines', window_start, window_start + INTERVAL 5 MINUTE, CAST(c AS DOUBLE) FROM lines WHERE c > 10
UNION ALL
SELECT 'failed_deployments', window_start, window_start + INTERVAL 15 MINUTE, CAST(c AS DOUBLE) FROM deploys WHERE c > 5
"""

HTTP_ERRORS_SQL = """
WITH bound AS (SELECT max("timestamp") AS m FROM app_requests)
SELECT resultCode,
       regexp_extract(regexp_replace(url, '^[A-Za-z][A-Za-z0-9+.-]*://', ''), '^[^/?]*(/[^?]*)', 1) AS path,
       count(*) AS requests
FROM app_requests, bound
WHERE "timestamp" > bound.m - INTERVAL 24 HOUR AND "timestamp" <= bound.m
  AND TRY_CAST(trim(resultCode) AS INTEGER) >= 400
GROUP BY 1, 2
ORDER BY requests DESC, resultCode ASC NULLS FIRST, path ASC NULLS FIRST
LIMIT 20
"""

TENANT_USAGE_SQL = """
WITH t AS (
    SELECT operation_id, arg_min(customDimensions['tenant'], (timestamp, id)) AS tenant FROM app_requests
    WHERE customDimensions['tenant'] IS NOT NULL GROUP BY 1)
SELECT t.tenant, d.type, d.target, count(*) AS calls, count(*) FILTER (WHERE NOT d.success) AS failed, coalesce(sum(d.duration), 0) AS total_ms
FROM app_dependencies d LEFT JOIN t ON t.operation_id = d.operation_id
GROUP BY 1, 2, 3
"""
