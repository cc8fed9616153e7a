"""The versioned orders table: one version per landing day, readable at any version or time.

History is an append-only change table of Parquet files partitioned by
``_version``. Each version holds the batch's winning row per order_id, stamped
``_op`` ('insert' or 'update'), ``_committed_at`` and ``ingested_at``; a small
``_commits`` table holds one row per version with its row metrics. Reading
the table at version v reduces the changes up to v: the first version of an
order supplies customer_id, product, order_date and region; the last one
supplies amount, quantity, total_amount and status. Both are one hash
aggregation keyed on order_id, so a read costs one shuffle however many
versions exist, and a read at version v scans only the folders up to v.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from skyfold.operators.relational import latest_per_key
from skyfold.operators.tables import upsert
from skyfold.plans.orders import clean_orders, order_feed, revenue_fact, type_orders
from skyfold.session import one_at_a_time, prepare, run_folder
from skyfold.sources.tables import spread_for_folders

TABLE_COLUMNS = ["order_id", "customer_id", "product", "amount", "quantity", "total_amount",
                 "order_date", "status", "region"]
KEEP_FIRST = ["customer_id", "product", "order_date", "region"]
TAKE_LAST = ["amount", "quantity", "total_amount", "status"]
TIE_BREAK = ["landed_at", "source_file", "status"]


def merge_source(raw: DataFrame) -> DataFrame:
    """Cleaned, typed rows with their UTC landing day."""
    typed = type_orders(clean_orders(raw))
    return typed.select(*TABLE_COLUMNS, "source_file", "landed_at").withColumn("batch_date", F.to_date("landed_at"))


def batch_winners(rows: DataFrame, keys: list[str] = ("order_id", "batch_date")) -> DataFrame:
    """Per order_id and batch: the row with the latest landed_at, then source_file, then status."""
    return latest_per_key(rows, list(keys), TIE_BREAK)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def apply_batches(spark: SparkSession, rows: DataFrame, table: str) -> list[int]:
    """Append one version per landing day not yet in the table; return the new versions.

    A landing day already applied is skipped, so re-running a batch changes nothing.
    """
    commits_path, changes_path = f"{table}/_commits", f"{table}/changes"
    has_table = _exists(spark, commits_path)
    applied = set()
    base = 0
    if has_table:
        commits = spark.read.parquet(commits_path).select("version", "batch_date").collect()
        applied = {r["batch_date"] for r in commits}
        base = max(r["version"] for r in commits) + 1
    # One row per landing day: bounded by the calendar, never by the data volume.
    per_day = rows.groupBy("batch_date").agg(F.count(F.lit(1)).alias("source_rows"),
                                             F.max("landed_at").alias("committed_at")).collect()
    new_days = sorted(r["batch_date"] for r in per_day if r["batch_date"] not in applied)
    if not new_days:
        return []
    info = {r["batch_date"]: r for r in per_day}
    versions = spark.createDataFrame(
        [(d, base + i, info[d]["committed_at"], info[d]["source_rows"]) for i, d in enumerate(new_days)],
        "batch_date date, _version long, _committed_at timestamp, source_rows long")
    winners = batch_winners(rows.join(F.broadcast(versions.select("batch_date")), "batch_date"))
    winners = winners.join(F.broadcast(versions.drop("source_rows")), "batch_date")
    first_new = winners.groupBy("order_id").agg(F.min("_version").alias("_first_version"))
    changes = winners.join(first_new, "order_id")
    if has_table:
        known = spark.read.parquet(changes_path).select("order_id").distinct().withColumn("_known", F.lit(True))
        changes = changes.join(known, "order_id", "left")
    else:
        changes = changes.withColumn("_known", F.lit(None).cast("boolean"))
    changes = changes.withColumn(
        "_op", F.when(F.coalesce(F.col("_known"), F.lit(False)) | (F.col("_version") > F.col("_first_version")),
                      "update").otherwise("insert")
    ).withColumn("ingested_at", F.col("_committed_at")).select(
        *TABLE_COLUMNS, "source_file", "landed_at", "batch_date", "_op", "_committed_at", "ingested_at", "_version")
    spread_for_folders(changes, ["_version"]).write.mode("append").partitionBy("_version").parquet(changes_path)
    new_versions = [base + i for i in range(len(new_days))]
    metrics = spark.read.parquet(changes_path).filter(F.col("_version").isin(new_versions)).groupBy("_version").agg(
        F.count_if(F.col("_op") == "insert").alias("rows_inserted"),
        F.count_if(F.col("_op") == "update").alias("rows_updated"))
    commits = versions.join(metrics, "_version", "left").select(
        F.col("_version").alias("version"), "batch_date", F.col("_committed_at").alias("committed_at"),
        F.when(F.col("_version") == 0, "WRITE").otherwise("MERGE").alias("operation"),
        "source_rows", F.coalesce("rows_inserted", F.lit(0)).alias("rows_inserted"),
        F.coalesce("rows_updated", F.lit(0)).alias("rows_updated"))
    commits.coalesce(1).write.mode("append").parquet(commits_path)
    return new_versions


def history(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/_commits").orderBy("version")


def state_from_changes(changes: DataFrame) -> DataFrame:
    """Reduce change rows to the table: first values from the first version, the rest from the last."""
    first = F.min_by(F.struct(*KEEP_FIRST), "_version").alias("_f")
    last = F.max_by(F.struct(*TAKE_LAST, "landed_at", "ingested_at", "_version"), "_version").alias("_l")
    return changes.groupBy("order_id").agg(first, last).select(
        "order_id", *[F.col(f"_f.{c}").alias(c) for c in KEEP_FIRST],
        *[F.col(f"_l.{c}").alias(c) for c in TAKE_LAST + ["landed_at", "ingested_at"]],
    ).select(*TABLE_COLUMNS, "landed_at", "ingested_at")


def as_of_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The table after the given version (the latest when None)."""
    changes = spark.read.parquet(f"{table}/changes")
    if version is not None:
        changes = changes.filter(F.col("_version") <= F.lit(version))
    return state_from_changes(changes)


def as_of_time(spark: SparkSession, table: str, ts: dt.datetime) -> DataFrame:
    """The table after the last version committed at or before ts; an error before the first."""
    row = spark.read.parquet(f"{table}/_commits").filter(F.col("committed_at") <= F.lit(ts)) \
        .agg(F.max("version").alias("v")).first()
    if row["v"] is None:
        raise ValueError(f"no version of {table} was committed at or before {ts}")
    return as_of_version(spark, table, row["v"])


def version_of_day(spark: SparkSession, table: str, day: dt.date) -> int:
    row = spark.read.parquet(f"{table}/_commits").filter(F.col("batch_date") == F.lit(day)).first()
    if row is None:
        raise ValueError(f"no version for landing day {day}")
    return row["version"]


def build_table(spark: SparkSession, data_dir: str, table: str | None = None,
                landed_before: dt.datetime | None = None) -> str:
    prepare(spark)
    table = table or run_folder(spark, "orders_table")
    rows = merge_source(order_feed(spark, data_dir))
    if landed_before is not None:
        rows = rows.filter(F.col("landed_at") < F.lit(landed_before))
    apply_batches(spark, rows, table)
    return table


def run_orders_merge_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landing day in order; return the table after the last batch."""
    table = build_table(spark, data_dir)
    return as_of_version(spark, table).select(*TABLE_COLUMNS)


def run_orders_as_of_version(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 2, 15)) -> DataFrame:
    table = build_table(spark, data_dir)
    return as_of_version(spark, table, version_of_day(spark, table, day)).select(*TABLE_COLUMNS)


def run_orders_as_of_time(spark: SparkSession, data_dir: str, ts: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    table = build_table(spark, data_dir)
    return as_of_time(spark, table, ts).select(*TABLE_COLUMNS)


def run_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, build_table(spark, data_dir))


def incremental_merge(target: DataFrame, source: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Merge only source rows landed after the target's high-water mark minus the lookback.

    The high-water mark is a one-row aggregate; it is resolved first and used
    as a literal filter so it reaches the source scan.
    """
    mark = target.agg(F.max("updated_at")).first()[0]
    if mark is not None:
        source = source.filter(F.col("landed_at") > F.lit(mark - dt.timedelta(days=lookback_days)))
    latest = latest_per_key(source.drop("batch_date"), ["order_id"], TIE_BREAK)
    batch = latest.withColumn("updated_at", F.col("landed_at")).select(*TABLE_COLUMNS, "updated_at")
    return upsert(target, batch, ["order_id"], TAKE_LAST + ["updated_at"])


def run_incremental_orders(spark: SparkSession, data_dir: str,
                           target_before: dt.datetime = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    table = build_table(spark, data_dir, landed_before=target_before)
    target = as_of_version(spark, table).withColumn("updated_at", F.col("landed_at")).select(*TABLE_COLUMNS, "updated_at")
    source = merge_source(order_feed(spark, data_dir))
    return incremental_merge(target, source)


def stage_table(table: DataFrame, as_of: dt.date, min_date: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Staging rules over the typed orders table."""
    from skyfold.plans.orders import KNOWN_STATUSES
    staged = table.select(
        "order_id", "customer_id", F.col("product").alias("product_name"),
        F.lower(F.trim("status")).alias("status"), F.lower(F.trim("region")).alias("region"),
        F.col("amount").alias("unit_price"), "quantity", "order_date",
    ).withColumn("total_amount", F.col("unit_price") * F.col("quantity")).withColumns({
        "order_year": F.year("order_date"), "order_month": F.month("order_date"),
        "order_day": F.dayofmonth("order_date")})
    keep = (
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
        & ~F.col("order_id").startswith("TEST") & ~F.col("customer_id").startswith("TEST")
        & (F.col("unit_price") > 0) & (F.col("quantity") > 0) & (F.col("total_amount") > 0)
        & F.col("order_date").between(F.lit(min_date), F.lit(as_of)) & F.col("status").isin(KNOWN_STATUSES)
    )
    return staged.filter(F.coalesce(keep, F.lit(False)))


def daily_run(spark: SparkSession, data_dir: str, run_date: dt.date, lake: str) -> DataFrame:
    """One daily run into a lake folder: copy, check, merge, stage, build the mart.

    Only one run at a time may use the folder. The mart comes from the table as it stood after ``run_date``, so
    running a day again gives the same mart whatever ran since. It is built even if a check failed, for whoever looks
    into it, but other jobs get it from released_mart, which refuses it then.
    """
    from skyfold.plans.quality import order_checks, run_suite
    prepare(spark)
    day = f"{run_date:%Y-%m-%d}"
    start = dt.datetime.combine(run_date, dt.time(), dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    with one_at_a_time(spark, lake):
        raw = order_feed(spark, data_dir).filter(F.col("landed_at") < F.lit(end))
        month = f"{lake}/raw/{run_date:%Y/%m}/until={day}"
        raw.filter(F.col("landed_at") >= F.lit(start.replace(day=1))).write.mode("overwrite").parquet(month)
        run_suite(spark.read.parquet(month), order_checks()).write.mode("overwrite").parquet(f"{lake}/quality/{day}")
        failed = spark.read.parquet(f"{lake}/quality/{day}").filter(~F.col("passed")).count()
        apply_batches(spark, merge_source(raw), f"{lake}/orders")
        version = history(spark, f"{lake}/orders").filter(F.col("batch_date") <= F.lit(run_date)).agg(F.max("version")).first()[0]
        staged = stage_table(as_of_version(spark, f"{lake}/orders", version), as_of=end.date())
        revenue_fact(staged).repartitionByRange("order_date").sortWithinPartitions("order_date", "product_name") \
            .write.mode("overwrite").parquet(f"{lake}/marts/fct_daily_revenue/{day}")
        spark.createDataFrame([(run_date, "failed" if failed else "succeeded", failed)],
                              "run_date date, state string, failed_checks long") \
            .write.mode("overwrite").parquet(f"{lake}/runs/{day}")
    return spark.read.parquet(f"{lake}/marts/fct_daily_revenue/{day}").select(
        "order_date", "product_name", "daily_revenue", "order_count", "units_sold", "avg_order_value",
        "unique_customers", "cumulative_revenue", "rolling_7d_avg_revenue", "revenue_rank_on_date")


def released_mart(spark: SparkSession, lake: str, run_date: dt.date) -> DataFrame:
    """The mart of a day for the jobs that follow; QualityGateFailed if a check of that run failed."""
    from skyfold.plans.quality import gate
    gate(spark.read.parquet(f"{lake}/quality/{run_date:%Y-%m-%d}"))
    return spark.read.parquet(f"{lake}/marts/fct_daily_revenue/{run_date:%Y-%m-%d}")


def run_daily_orders_run(spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    prepare(spark)
    return daily_run(spark, data_dir, run_date, run_folder(spark, "daily_orders_run"))


def run_list_customer_orders(spark: SparkSession, data_dir: str, customer_id: str | None = "C0000000000",
                             status: str | None = "completed", offset: int = 40, limit: int = 20) -> DataFrame:
    """One page of a customer's orders from the merged table, newest first."""
    from skyfold.plans.orders import list_orders
    table = as_of_version(spark, build_table(spark, data_dir))
    return list_orders(table, customer_id, status, offset, limit).select(
        "position", "order_id", "order_date", "product", "status", "total_amount")


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# batch ETL and the versioned table return; the tests compare the Spark jobs with them.

CLEAN_TYPED_ORDERS_SQL = """
SELECT order_id, customer_id, product, coalesce(status, 'unknown') AS status, coalesce(region, 'unknown') AS region,
       TRY_CAST(trim(amount) AS DECIMAL(10, 2)) AS amount,
       CASE WHEN regexp_full_match(trim(coalesce(quantity, '1')), '[0-9]+')
            THEN TRY_CAST(trim(coalesce(quantity, '1')) AS INTEGER) END AS quantity,
       round(TRY_CAST(trim(amount) AS DECIMAL(10, 2))
             * CASE WHEN regexp_full_match(trim(coalesce(quantity, '1')), '[0-9]+')
                    THEN TRY_CAST(trim(coalesce(quantity, '1')) AS INTEGER) END, 2) AS total_amount,
       CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS order_date,
       landed_at, source_file, CAST(landed_at AS DATE) AS batch_date
FROM order_feed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  AND isfinite(TRY_CAST(trim(amount) AS DOUBLE)) AND TRY_CAST(trim(amount) AS DOUBLE) > 0
  AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL
"""

ORDERS_BATCH_ETL_SQL = """
SELECT order_date, product, year(order_date) AS year, month(order_date) AS month, sum(total_amount) AS daily_revenue,
       count(*) AS order_count, avg(CAST(amount AS DOUBLE)) AS avg_order_value, sum(quantity) AS total_units_sold,
       count(DISTINCT customer_id) AS unique_customers
FROM (""" + CLEAN_TYPED_ORDERS_SQL + """) WHERE status = 'completed'
GROUP BY 1, 2, 3, 4
"""

BATCH_WINNERS_SQL = """
SELECT *, dense_rank() OVER (ORDER BY batch_date) - 1 AS version,
       max(landed_at) OVER (PARTITION BY batch_date) AS committed_at
FROM (""" + CLEAN_TYPED_ORDERS_SQL + """)
QUALIFY row_number() OVER (PARTITION BY order_id, batch_date ORDER BY landed_at DESC, source_file DESC,
                           status DESC, customer_id DESC NULLS LAST, product DESC NULLS LAST,
                           amount DESC NULLS LAST, quantity DESC NULLS LAST, total_amount DESC NULLS LAST,
                           order_date DESC NULLS LAST, region DESC NULLS LAST) = 1
"""


def merged_table_sql(through: str) -> str:
    """The versioned table after the batches kept by ``through`` (a condition on version and committed_at)."""
    return """
WITH w AS (SELECT * FROM (""" + BATCH_WINNERS_SQL.replace("QUALIFY", "QUALIFY true AND") + """) WHERE """ + through + """),
firsts AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date) = 1),
lasts AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1)
SELECT f.order_id, f.customer_id, f.product, l.amount, l.quantity, l.total_amount, f.order_date, l.status, f.region
FROM firsts f JOIN lasts l ON l.order_id = f.order_id
"""


ORDERS_MERGE_BATCH_SQL = merged_table_sql("true")

ORDERS_AS_OF_VERSION_SQL = merged_table_sql("batch_date <= DATE '2024-02-15'")

ORDERS_AS_OF_TIME_SQL = merged_table_sql(
    "version <= (SELECT max(version) FROM (" + BATCH_WINNERS_SQL
    + ") WHERE committed_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00')")

LIST_CUSTOMER_ORDERS_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY order_date DESC, order_id DESC) AS position, order_id, order_date, product,
           status, total_amount
    FROM (""" + ORDERS_MERGE_BATCH_SQL + """) WHERE customer_id = 'C0000000000' AND status = 'completed')
WHERE position > 40 AND position <= 60
"""

TABLE_HISTORY_SQL = """
WITH src AS (SELECT batch_date, count(*) AS source_rows, max(landed_at) AS committed_at
             FROM (""" + CLEAN_TYPED_ORDERS_SQL + """) GROUP BY 1),
w AS (SELECT order_id, batch_date FROM (""" + BATCH_WINNERS_SQL + """)),
firsts AS (SELECT order_id, min(batch_date) AS first_day FROM w GROUP BY 1),
ops AS (SELECT w.batch_date, count(*) FILTER (WHERE w.batch_date = f.first_day) AS rows_inserted,
               count(*) FILTER (WHERE w.batch_date > f.first_day) AS rows_updated
        FROM w JOIN firsts f ON f.order_id = w.order_id GROUP BY 1)
SELECT dense_rank() OVER (ORDER BY s.batch_date) - 1 AS version, s.batch_date, s.committed_at,
       CASE WHEN dense_rank() OVER (ORDER BY s.batch_date) = 1 THEN 'WRITE' ELSE 'MERGE' END AS operation,
       s.source_rows, coalesce(o.rows_inserted, 0) AS rows_inserted, coalesce(o.rows_updated, 0) AS rows_updated
FROM src s LEFT JOIN ops o ON o.batch_date = s.batch_date
"""

INCREMENTAL_ORDERS_SQL = """
WITH all_rows AS (""" + CLEAN_TYPED_ORDERS_SQL + """),
early_w AS (
    SELECT * FROM all_rows WHERE landed_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY order_id, batch_date ORDER BY landed_at DESC, source_file DESC,
                               status DESC, customer_id DESC NULLS LAST, product DESC NULLS LAST,
                               amount DESC NULLS LAST, quantity DESC NULLS LAST, total_amount DESC NULLS LAST,
                               order_date DESC NULLS LAST, region DESC NULLS LAST) = 1),
ef AS (SELECT * FROM early_w QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date) = 1),
el AS (SELECT * FROM early_w QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1),
target AS (SELECT f.order_id, f.customer_id, f.product, l.amount, l.quantity, l.total_amount, f.order_date, l.status,
                  f.region, l.landed_at AS updated_at
           FROM ef f JOIN el l ON l.order_id = f.order_id),
mark AS (SELECT max(updated_at) - INTERVAL 7 DAY AS lo FROM target),
src AS (
    SELECT a.* FROM all_rows a, mark WHERE a.landed_at > mark.lo
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC,
                               status DESC, customer_id DESC NULLS LAST, product DESC NULLS LAST,
                               amount DESC NULLS LAST, quantity DESC NULLS LAST, total_amount DESC NULLS LAST,
                               order_date DESC NULLS LAST, region DESC NULLS LAST) = 1)
SELECT coalesce(t.order_id, s.order_id) AS order_id, coalesce(t.customer_id, s.customer_id) AS customer_id,
       CASE WHEN t.order_id IS NOT NULL THEN t.product ELSE s.product END AS product,
       CASE WHEN s.order_id IS NOT NULL THEN s.amount ELSE t.amount END AS amount,
       CASE WHEN s.order_id IS NOT NULL THEN s.quantity ELSE t.quantity END AS quantity,
       CASE WHEN s.order_id IS NOT NULL THEN s.total_amount ELSE t.total_amount END AS total_amount,
       CASE WHEN t.order_id IS NOT NULL THEN t.order_date ELSE s.order_date END AS order_date,
       CASE WHEN s.order_id IS NOT NULL THEN s.status ELSE t.status END AS status,
       CASE WHEN t.order_id IS NOT NULL THEN t.region ELSE s.region END AS region,
       CASE WHEN s.order_id IS NOT NULL THEN s.landed_at ELSE t.updated_at END AS updated_at
FROM target t FULL OUTER JOIN src s ON s.order_id = t.order_id
"""

DAILY_ORDERS_RUN_SQL = """
WITH merged AS (""" + merged_table_sql("batch_date <= DATE '2024-03-31'") + """),
staged AS (
    SELECT order_id, customer_id, product AS product_name, lower(trim(status)) AS status,
           lower(trim(region)) AS region, amount AS unit_price, quantity, amount * quantity AS total_amount, order_date
    FROM merged
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
      AND NOT starts_with(order_id, 'TEST') AND NOT starts_with(customer_id, 'TEST')
      AND amount > 0 AND quantity > 0 AND amount * quantity > 0
      AND order_date BETWEEN DATE '2020-01-01' AND DATE '2024-04-01'
      AND lower(trim(status)) IN ('pending', 'processing', 'completed', 'cancelled', 'refunded', 'unknown')),
daily AS (
    SELECT order_date, product_name, sum(total_amount) AS daily_revenue, count(*) AS order_count,
           sum(quantity) AS units_sold, avg(CAST(total_amount AS DOUBLE)) AS avg_order_value,
           count(DISTINCT customer_id) AS unique_customers
    FROM staged WHERE status = 'completed' GROUP BY 1, 2)
SELECT *,
       sum(daily_revenue) OVER (PARTITION BY product_name ORDER BY order_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
       avg(CAST(daily_revenue AS DOUBLE)) OVER (PARTITION BY product_name ORDER BY order_date
                                                ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_revenue,
       rank() OVER (PARTITION BY order_date ORDER BY daily_revenue DESC) AS revenue_rank_on_date
FROM daily
"""
