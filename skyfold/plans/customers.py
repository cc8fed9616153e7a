"""Customer history and order enrichment: type 2 versions, point-in-time segments, calendar.

Snapshot tables hold a handful of rows per customer, so windows partitioned
by customer_id stay small. Order-side work (a few customers place a large
share of orders) is done with aggregations that combine partially before the
shuffle and with joins on the customer key, never with a window over a
customer's orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.casts import band, strict_date
from skyfold.operators.joins import point_in_time
from skyfold.operators.tables import delete_stored, scd2
from skyfold.operators.windows import recency
from skyfold.plans.orders import ORDERS_STAGING_SQL, order_feed, stage_orders
from skyfold.session import prepare, run_folder
from skyfold.sources.tables import read_table, write_partitioned

TRACKED = ["name", "email", "segment", "country"]


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer snapshots with repeated (customer_id, snapshot_date) copies removed."""
    return read_table(spark, data_dir, "customer_snapshots").dropDuplicates(["customer_id", "snapshot_date"])


def customer_versions(snaps: DataFrame) -> DataFrame:
    return scd2(snaps, ["customer_id"], TRACKED, "snapshot_date")


def run_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stretch of unchanged name, email, segment and country."""
    prepare(spark)
    return customer_versions(snapshots(spark, data_dir)).select(
        "customer_id", *TRACKED, "valid_from", "valid_to", "is_current")


def run_prune_customer_exports(spark: SparkSession, data_dir: str, keep: int = 5, out_dir: str | None = None, folders: int | None = None) -> DataFrame:
    """Keep each customer's newest exports in the stored table and delete older ones; return what happens to each.

    The table is partitioned by a hash of the customer, so only folders with an old export are rewritten.
    """
    prepare(spark)
    if keep < 1:
        raise ValueError("at least one export of each customer must stay")
    table = f"{out_dir or run_folder(spark, 'customer_exports')}/exports"
    exports = snapshots(spark, data_dir)
    folders = folders or 8 + exports.count() // 1_000_000
    write_partitioned(exports.withColumn("folder", F.pmod(F.hash("customer_id"), F.lit(folders))), table, ["folder"])
    placed = recency(spark.read.parquet(table).select("folder", "customer_id", "snapshot_date"), ["customer_id"], "snapshot_date")
    delete_stored(spark, table, "folder", placed.filter(F.col("recency") > keep).drop("recency"))
    return placed.select("customer_id", "snapshot_date", "recency", F.when(F.col("recency") <= keep, "keep").otherwise("delete").alias("action"))


def curated_customers(snaps: DataFrame) -> DataFrame:
    """Each customer's newest attributes in one spelling; a signup date in neither of the two known forms gives null."""
    newest = snaps.groupBy("customer_id").agg(F.max(F.struct("snapshot_date", *TRACKED, "signup_date")).alias("s")).select("customer_id", "s.*")
    day_first = F.when(F.col("signup_date").rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.concat_ws("-", *[
        F.substring("signup_date", at, n) for at, n in ((7, 4), (4, 2), (1, 2))]))
    parts = newest.withColumn("_day_first", day_first)
    tidy = lambda c: F.lower(F.trim(c)).alias(c)
    return parts.select("customer_id", F.trim("name").alias("name"), tidy("email"), tidy("segment"),
                        F.coalesce(strict_date("signup_date"), strict_date("_day_first")).alias("signup_date"), "country")


def run_customer_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated customers in one folder per segment and return them."""
    prepare(spark)
    out = out_dir or run_folder(spark, "customer_segments")
    curated = curated_customers(snapshots(spark, data_dir))
    # The folder name is a copy, so null and empty segments stay apart in the rows.
    write_partitioned(curated.withColumn("segment_folder", F.col("segment")), out, ["segment_folder"])
    return spark.read.parquet(out).drop("segment_folder")


def latest_segment(snaps: DataFrame) -> DataFrame:
    """Segment of each customer's newest snapshot."""
    return snaps.groupBy("customer_id").agg(F.max_by("segment", "snapshot_date").alias("customer_tier"))


def enrich(staged: DataFrame, snaps: DataFrame) -> DataFrame:
    """Tier, revenue band, first order date and repeat flag for every staged order."""
    firsts = staged.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))
    out = staged.join(latest_segment(snaps), "customer_id", "left").join(firsts, "customer_id", "left")
    return out.select(
        "order_id", "customer_id", "order_date", "total_amount", "customer_tier",
        band("total_amount", [(50, "low"), (200, "medium")], "high").alias("revenue_band"),
        "first_order_date",
        F.datediff("order_date", "first_order_date").alias("days_since_first"),
        (F.col("order_date") > F.col("first_order_date")).alias("is_repeat_cust"),
    )


def run_enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return enrich(stage_orders(order_feed(spark, data_dir)), snapshots(spark, data_dir))


def segment_revenue(staged: DataFrame, versions: DataFrame) -> DataFrame:
    """Completed revenue per month and the segment each customer had on the order date."""
    completed = staged.filter(F.col("status") == "completed").select(
        "customer_id", "order_date", "total_amount")
    tagged = point_in_time(completed, versions.select("customer_id", "segment", "valid_from", "valid_to"),
                           "customer_id", F.col("order_date"))
    return tagged.groupBy(F.trunc("order_date", "month").alias("order_month"), "segment").agg(
        F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("customer_id").alias("customers"),
    )


def run_customer_revenue_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return segment_revenue(stage_orders(order_feed(spark, data_dir)), customer_versions(snapshots(spark, data_dir)))


def date_dimension(staged: DataFrame) -> DataFrame:
    """Every day from the first to the last order date, with calendar attributes.

    The bounds come from one aggregate; the days are generated from them, so
    the table grows with the calendar span, not with the orders.
    """
    bounds = staged.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    dow = F.dayofweek("date_day")
    return days.select(
        "date_day", F.year("date_day").alias("year"), F.quarter("date_day").alias("quarter"),
        F.month("date_day").alias("month"), F.dayofmonth("date_day").alias("day"),
        dow.alias("day_of_week"), dow.isin(1, 7).alias("is_weekend"),
        F.trunc("date_day", "month").alias("month_start"),
    )


def run_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return date_dimension(stage_orders(order_feed(spark, data_dir)))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# customer history returns; the tests compare the Spark job with it.

CUSTOMER_SCD2_SQL = """
WITH snaps AS (SELECT DISTINCT * FROM customer_snapshots),
flagged AS (
    SELECT *, lag(name) OVER w IS DISTINCT FROM name OR lag(email) OVER w IS DISTINCT FROM email
              OR lag(segment) OVER w IS DISTINCT FROM segment OR lag(country) OVER w IS DISTINCT FROM country
              OR row_number() OVER w = 1 AS starts
    FROM snaps WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)),
versions AS (SELECT customer_id, name, email, segment, country, snapshot_date AS valid_from FROM flagged WHERE starts)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
FROM versions
"""

ENRICH_ORDERS_SQL = """
WITH staged AS (""" + ORDERS_STAGING_SQL + """),
latest AS (
    SELECT customer_id, segment FROM (SELECT DISTINCT * FROM customer_snapshots)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) = 1),
firsts AS (SELECT customer_id, min(order_date) AS first_order_date FROM staged GROUP BY 1)
SELECT s.order_id, s.customer_id, s.order_date, s.total_amount, l.segment AS customer_tier,
       CASE WHEN s.total_amount < 50 THEN 'low' WHEN s.total_amount < 200 THEN 'medium' ELSE 'high' END AS revenue_band,
       f.first_order_date, CAST(date_diff('day', f.first_order_date, s.order_date) AS INTEGER) AS days_since_first,
       s.order_date > f.first_order_date AS is_repeat_cust
FROM staged s LEFT JOIN latest l ON l.customer_id = s.customer_id
LEFT JOIN firsts f ON f.customer_id = s.customer_id
"""

CUSTOMER_REVENUE_POINT_IN_TIME_SQL = """
WITH staged AS (SELECT * FROM (""" + ORDERS_STAGING_SQL + """) WHERE status = 'completed'),
versions AS (""" + CUSTOMER_SCD2_SQL + """)
SELECT CAST(date_trunc('month', s.order_date) AS DATE) AS order_month, v.segment, sum(s.total_amount) AS revenue,
       count(*) AS order_count, count(DISTINCT s.customer_id) AS customers
FROM staged s LEFT JOIN versions v ON v.customer_id = s.customer_id AND v.valid_from <= s.order_date
     AND (v.valid_to IS NULL OR s.order_date < v.valid_to)
GROUP BY 1, 2
"""

PRUNE_CUSTOMER_EXPORTS_SQL = """
SELECT customer_id, snapshot_date, CAST(n AS INTEGER) AS recency, CASE WHEN n <= 5 THEN 'keep' ELSE 'delete' END AS action
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) AS n
      FROM (SELECT DISTINCT customer_id, snapshot_date FROM customer_snapshots))
"""

CUSTOMER_SEGMENTS_SQL = """
SELECT customer_id, trim(name, ' ') AS name, lower(trim(email, ' ')) AS email, lower(trim(segment, ' ')) AS segment,
       CAST(coalesce(CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(signup_date, '%Y-%m-%d') END,
                     CASE WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(signup_date, '%d/%m/%Y') END)
            AS DATE) AS signup_date, country
FROM customer_snapshots
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date DESC) = 1
"""
