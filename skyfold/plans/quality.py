"""Data-quality checks and the gate that blocks downstream work.

A check is a name, an aggregate expression counting affected rows and a rule
deciding whether it passes. :func:`run_suite` evaluates every check in one
aggregation (one scan of the data), then turns the single result row into one
report row per check with ``inline`` - nothing is collected to the driver
except by :func:`gate`, which reads the few report rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.casts import finite_float, strict_date, to_money
from skyfold.functions.time import parse_span, utc
from skyfold.plans.orders import BUSINESS_COLUMNS, KNOWN_PRODUCTS, KNOWN_STATUSES, RAW_ORDERS_COPY_SQL, order_feed
from skyfold.session import prepare, run_folder
from skyfold.sources.tables import read_table, stream_table
from skyfold.streaming.runner import BatchState, run_until_caught_up


def row_count() -> Column:
    """The row count column of a check's aggregate."""
    return F.col("_n")


@dataclass
class Check:
    """A data-quality check: affected-row count and pass rule over (affected, n)."""

    name: str
    affected: Column
    passes: Callable[[Column, Column], Column] = field(default=lambda a, n: a == 0)
    on_missing: str = "skip"


class QualityGateFailed(RuntimeError):
    pass


def row_count_between(lo: int = 1, hi: int | None = None) -> Check:
    """Row count in [lo, hi]; affected is 1 on failure."""
    n = F.count(F.lit(1))
    ok = (n >= lo) & (n <= hi) if hi is not None else (n >= lo)
    return Check("row_count", F.when(ok, 0).otherwise(1))


def not_null(col: str, name: str | None = None) -> Check:
    return Check(name or f"{col}_not_null", F.count_if(F.col(col).isNull()))


def unique(col: str, name: str | None = None) -> Check:
    return Check(name or f"{col}_unique", F.count(col) - F.count_distinct(col))


def positive_number(col: str, name: str | None = None, hi: float | None = None) -> Check:
    x = finite_float(col)
    bad = x.isNull() | (x <= 0) | ((x > hi) if hi is not None else F.lit(False))
    return Check(name or f"{col}_positive", F.count_if(bad))


def in_set(col: str, values: list[str], mostly: float = 1.0, name: str | None = None) -> Check:
    affected = F.count_if(~F.coalesce(F.col(col).isin(values), F.lit(False)))
    if mostly >= 1.0:
        return Check(name or f"{col}_in_set", affected)
    return Check(name or f"{col}_in_set", affected,
                 lambda a, n: (n > 0) & (F.try_divide((n - a).cast("double"), n) >= mostly))


def valid_date(col: str, not_after=None, name: str | None = None) -> Check:
    d = strict_date(col)
    bad = d.isNull() | ((d > F.lit(not_after)) if not_after is not None else F.lit(False))
    return Check(name or f"{col}_valid", F.count_if(bad))


def matches_regex(col: str, pattern: str, name: str | None = None) -> Check:
    """Affected are values that the pattern does not match in whole; nulls pass."""
    return Check(name or f"{col}_matches", F.count_if(~F.col(col).rlike(rf"\A(?:{pattern})\z")))


def mean_between(col: str, lo: float = 10, hi: float = 500, name: str | None = None) -> Check:
    """Mean of the values that are there, ends included; no values fail."""
    m = F.avg(F.col(col).cast("double"))
    return Check(name or f"{col}_mean_between", F.when(m.between(lo, hi), 0).otherwise(1))


def fresh(ts: str, max_age: str, as_of: dt.datetime, name: str | None = None) -> Check:
    """Some time lies at most ``max_age`` before as_of; later ones do not count."""
    since = F.lit(utc(as_of) - parse_span(max_age))
    return Check(name or f"{ts}_fresh", F.when(F.count_if(F.col(ts).between(since, F.lit(utc(as_of)))) > 0, 0).otherwise(1))


def references(df: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """One row, affected_rows: rows whose non-null foreign key has no parent.

    Rows are counted per key before the join, so a frequent key is one row there.
    """
    used = df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    unknown = used.join(parent.select(F.col(key).alias("_key")).distinct(), "_key", "left_anti")
    return unknown.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("affected_rows"))


def order_checks() -> list[Check]:
    """The eight expectations over raw order rows."""
    return [
        row_count_between(1),
        not_null("order_id"),
        unique("order_id"),
        positive_number("amount", name="amount_positive"),
        in_set("product", KNOWN_PRODUCTS, mostly=0.99, name="product_in_set"),
        valid_date("order_date", name="order_date_valid"),
        in_set("status", KNOWN_STATUSES, name="status_in_set"),
        not_null("customer_id"),
    ]


def run_suite(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Evaluate all checks in one pass; one report row per check."""
    agg = df.agg(F.count(F.lit(1)).alias("_n"), *[c.affected.alias(f"_a{i}") for i, c in enumerate(checks)])
    rows = []
    for i, c in enumerate(checks):
        a = F.col(f"_a{i}").cast("long")
        rows.append(F.struct(
            F.lit(i + 1).alias("check_order"), F.lit(c.name).alias("name"),
            F.coalesce(c.passes(a, row_count()), F.lit(False)).alias("passed"), a.alias("affected_rows"),
            F.coalesce(F.try_divide(100.0 * a, row_count()), F.lit(0.0)).alias("affected_pct"),
        ))
    return agg.select(F.inline(F.array(*rows)))


def gate(report: DataFrame) -> DataFrame:
    """Raise QualityGateFailed when any check failed; the report is a handful of rows."""
    failed = [r["name"] for r in report.filter(~F.col("passed")).select("name").collect()]
    if failed:
        raise QualityGateFailed("failed checks: " + ", ".join(failed))
    return report


def store_report(report: DataFrame, out: str, next_job: Callable[[], object] | None = None) -> DataFrame:
    """Store a report with its passed and failed counts, then start the next job only if every check passed."""
    report.write.mode("overwrite").parquet(f"{out}/report")
    stored = report.sparkSession.read.parquet(f"{out}/report")
    stored.agg(F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias("failed")) \
        .write.mode("overwrite").json(f"{out}/summary")
    if next_job is not None:
        gate(stored)
        next_job()
    return stored


def run_orders_quality_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            next_job: Callable[[], object] | None = None) -> DataFrame:
    """Run the order expectations and store the report; a failed one keeps the next job from starting."""
    prepare(spark)
    return store_report(run_suite(order_feed(spark, data_dir), order_checks()),
                        out_dir or run_folder(spark, "orders_quality_gate"), next_job)


def source_report(feed: DataFrame, customers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """What the order expectations leave out: column list, date shape, mean amount, known customers, freshness.

    A missing column counts as null in the other checks.
    """
    columns = [*BUSINESS_COLUMNS, "source_file", "landed_at"]
    rows = feed.withColumns({c: F.lit(None).cast("timestamp" if c == "landed_at" else "string") for c in columns if c not in feed.columns})
    suite = run_suite(rows.withColumn("amount", to_money("amount")), [
        matches_regex("order_date", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "order_date_shape"),
        mean_between("amount", name="amount_mean"), fresh("landed_at", "24 hours", as_of, "fresh")])
    others = references(rows, "customer_id", customers, "customer_id").select(F.lit("customer_known").alias("name"), "affected_rows").union(
        feed.sparkSession.range(1).select(F.lit("columns_match"), F.lit(int(feed.columns != columns)).cast("long")))
    order = ["columns_match", "order_date_shape", "amount_mean", "customer_known", "fresh"]
    return suite.select("name", "affected_rows").union(others).select(
        F.array_position(F.lit(order), F.col("name")).cast("int").alias("check_order"), "name",
        (F.col("affected_rows") == 0).alias("passed"), "affected_rows")


def run_orders_source_checks(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 4, 1), out_dir: str | None = None,
                             next_job: Callable[[], object] | None = None) -> DataFrame:
    """Check the raw feed against its sources and store the report; a failed check keeps the next job from starting."""
    prepare(spark)
    report = source_report(order_feed(spark, data_dir), read_table(spark, data_dir, "customer_snapshots"), as_of)
    return store_report(report, out_dir or run_folder(spark, "orders_source_checks"), next_job)


def validate_files(rows: DataFrame) -> DataFrame:
    """Per arriving file: its first landing time and the four row checks over its distinct rows."""
    amount = finite_float("amount")
    first = rows.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    distinct_rows = rows.dropDuplicates()
    checks = distinct_rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_order_ids"),
        F.count_if(amount.isNull() | (amount <= 0)).alias("bad_amounts"),
        F.count_if(strict_date("order_date").isNull()).alias("bad_dates"),
        F.count_if(~F.coalesce(F.col("status").isin(KNOWN_STATUSES), F.lit(False))).alias("bad_statuses"),
    )
    out = first.join(checks, "source_file")
    return out.withColumn("passed", (F.col("null_order_ids") + F.col("bad_amounts") + F.col("bad_dates")
                                     + F.col("bad_statuses")) == 0)


def run_validate_arriving_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order files as they land: the feed is read as a file stream, and each
    micro-batch reports only the source files no earlier batch has seen."""
    prepare(spark)
    out = run_folder(spark, "validate_arriving_files")
    state = BatchState(f"{out}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = state.earlier(spark, "seen_files", batch_id, "source_file string")
        fresh = batch.join(seen, "source_file", "left_anti")
        report = validate_files(fresh).persist()
        state.record(report.select("source_file"), "seen_files", batch_id)
        report.write.mode("overwrite").parquet(f"{out}/reports/batch={batch_id}")
        report.unpersist()

    run_until_caught_up(stream_table(spark, data_dir, "order_feed"), "validate_arriving_files",
                        f"{out}/checkpoint", handler=handle)
    return spark.read.parquet(f"{out}/reports/batch=*").drop("batch")


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# checks return; the tests compare the Spark jobs with them.

VALIDATE_ARRIVING_FILES_SQL = """
WITH firsts AS (SELECT source_file, min(landed_at) AS landed_at FROM order_feed GROUP BY 1),
d AS (SELECT DISTINCT * FROM order_feed),
c AS (
    SELECT source_file, count(*) AS rows,
           count(*) FILTER (WHERE order_id IS NULL) AS null_order_ids,
           count(*) FILTER (WHERE coalesce(NOT (isfinite(TRY_CAST(trim(amount) AS DOUBLE))
                                                AND TRY_CAST(trim(amount) AS DOUBLE) > 0), true)) AS bad_amounts,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                               AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false))
               AS bad_dates,
           count(*) FILTER (WHERE NOT coalesce(status IN ('pending', 'processing', 'completed', 'cancelled',
                                                          'refunded', 'unknown'), false)) AS bad_statuses
    FROM d GROUP BY 1)
SELECT f.source_file, f.landed_at, c.rows, c.null_order_ids, c.bad_amounts, c.bad_dates, c.bad_statuses,
       c.null_order_ids + c.bad_amounts + c.bad_dates + c.bad_statuses = 0 AS passed
FROM firsts f JOIN c ON c.source_file = f.source_file
"""

ORDERS_QUALITY_GATE_SQL = """
WITH n AS (SELECT count(*) AS n FROM order_feed),
a AS (
    SELECT CASE WHEN count(*) >= 1 THEN 0 ELSE 1 END AS a1,
           count(*) FILTER (WHERE order_id IS NULL) AS a2,
           count(order_id) - count(DISTINCT order_id) AS a3,
           count(*) FILTER (WHERE coalesce(NOT (isfinite(TRY_CAST(trim(amount) AS DOUBLE))
                                                AND TRY_CAST(trim(amount) AS DOUBLE) > 0), true)) AS a4,
           count(*) FILTER (WHERE NOT coalesce(product IN ('Widget A', 'Widget B', 'Widget C', 'Gadget Pro',
                                                           'Gadget Lite', 'Super Widget'), false)) AS a5,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                               AND try_strptime(order_date, '%Y-%m-%d') IS NOT NULL, false)) AS a6,
           count(*) FILTER (WHERE NOT coalesce(status IN ('pending', 'processing', 'completed', 'cancelled',
                                                          'refunded', 'unknown'), false)) AS a7,
           count(*) FILTER (WHERE customer_id IS NULL) AS a8
    FROM order_feed),
checks AS (
    SELECT * FROM (VALUES (1, 'row_count'), (2, 'order_id_not_null'), (3, 'order_id_unique'),
                          (4, 'amount_positive'), (5, 'product_in_set'), (6, 'order_date_valid'),
                          (7, 'status_in_set'), (8, 'customer_id_not_null')) AS t(check_order, name)),
rows AS (
    SELECT c.check_order, c.name,
           CASE c.check_order WHEN 1 THEN a1 WHEN 2 THEN a2 WHEN 3 THEN a3 WHEN 4 THEN a4 WHEN 5 THEN a5
                              WHEN 6 THEN a6 WHEN 7 THEN a7 ELSE a8 END AS affected_rows, n.n
    FROM checks c, a, n)
SELECT CAST(check_order AS INTEGER) AS check_order, name,
       CASE WHEN check_order = 5 THEN n > 0 AND (n - affected_rows) / n >= 0.99 ELSE affected_rows = 0 END AS passed,
       affected_rows, CASE WHEN n = 0 THEN 0 ELSE 100.0 * affected_rows / n END AS affected_pct
FROM rows
"""

ORDERS_SOURCE_CHECKS_SQL = """
WITH a AS (
    SELECT count(*) FILTER (WHERE NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS shape,
           count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customer_snapshots)) AS unknown,
           count(*) FILTER (WHERE landed_at BETWEEN TIMESTAMP '2024-03-31' AND TIMESTAMP '2024-04-01') AS recent
    FROM order_feed),
m AS (SELECT avg(amount) AS mean FROM ({copy})),
checks AS (
    SELECT 1 AS check_order, 'columns_match' AS name, 0 AS affected_rows
    UNION ALL SELECT 2, 'order_date_shape', shape FROM a
    UNION ALL SELECT 3, 'amount_mean', CASE WHEN mean BETWEEN 10 AND 500 THEN 0 ELSE 1 END FROM m
    UNION ALL SELECT 4, 'customer_known', unknown FROM a
    UNION ALL SELECT 5, 'fresh', CASE WHEN recent > 0 THEN 0 ELSE 1 END FROM a)
SELECT check_order, name, affected_rows = 0 AS passed, affected_rows FROM checks
""".replace("{copy}", RAW_ORDERS_COPY_SQL)
