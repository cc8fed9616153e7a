"""Warehouse jobs over the sales fact and its dimensions: revenue report, order documents, leaderboards, key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.joins import star_join
from skyfold.operators.windows import leaderboard
from skyfold.plans.orders import order_feed
from skyfold.session import prepare, run_folder
from skyfold.sources.tables import read_table


def star_sales(lineitem: DataFrame, orders: DataFrame, part: DataFrame, customer: DataFrame, nation: DataFrame,
               region: DataFrame) -> DataFrame:
    """Revenue, units and orders per order year, part category and customer region.

    The fact is summed per order and part before it meets a dimension, and per order and category before it meets the
    orders. Each order then has one row for a category, so counting rows counts orders.
    """
    sums = lambda rows, *keys: rows.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    fact = lineitem.select("l_orderkey", "l_partkey", (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
                           F.col("l_quantity").alias("units"))
    categories = part.select("p_partkey", F.col("p_type").alias("category"))
    sold = sums(star_join(sums(fact, "l_orderkey", "l_partkey"), [(categories, "l_partkey", "p_partkey")]), "l_orderkey", "category")
    homes = star_join(customer.select("c_custkey", "c_nationkey"), [
        (nation.select("n_nationkey", "n_regionkey"), "c_nationkey", "n_nationkey"),
        (region.select("r_regionkey", F.col("r_name").alias("region")), "n_regionkey", "r_regionkey")]).select("c_custkey", "region")
    placed = star_join(orders.select("o_orderkey", F.year("o_orderdate").alias("order_year"), "o_custkey"),
                       [(homes, "o_custkey", "c_custkey")]).drop("o_custkey")
    return star_join(sold, [(placed, "l_orderkey", "o_orderkey")]).groupBy("order_year", "category", "region").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.count("l_orderkey").alias("order_count"))


def run_star_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return star_sales(*(read_table(spark, data_dir, t) for t in ("lineitem", "orders", "part", "customer", "nation", "region")))


# ---------------------------------------------------------------- order documents

def order_documents(orders: DataFrame, lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One document per order with its sorted items and total; `reason` says why an order is rejected, else null.

    An item without a price or quantity adds nothing to the total.
    """
    lines = star_join(lineitem.select("l_orderkey", "l_linenumber", F.col("l_partkey").alias("product_id"), F.col("l_quantity").alias("quantity")),
                      [(part.select("p_partkey", F.col("p_name").alias("name"), F.col("p_retailprice").alias("price")), "product_id", "p_partkey")])
    items = lines.filter("l_orderkey IS NOT NULL").groupBy("l_orderkey").agg(
        F.sort_array(F.collect_list(F.struct("l_linenumber", "product_id", "quantity", "name", "price"))).alias("items"))
    total = F.aggregate("items", F.lit(0.0), lambda sum_, i: sum_ + F.coalesce(i["price"] * i["quantity"], F.lit(0.0)))
    reason = F.when(F.col("o_custkey").isNull(), "no customer").when(F.col("items").isNull(), "no items")
    return orders.join(items, F.col("o_orderkey") == F.col("l_orderkey"), "left").select(
        F.col("o_orderkey").alias("order_id"), F.col("o_custkey").alias("customer_id"),
        F.transform("items", lambda i: F.struct(i["product_id"].alias("product_id"), i["name"].alias("name"), i["price"].alias("price"),
                                                i["quantity"].alias("quantity"))).alias("items"),
        F.round(total, 2).alias("total"), F.lit("PENDING").alias("status"), reason.alias("reason"))


def run_create_order_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted and rejected orders in one pass, each to a folder of its own; return the accepted ones."""
    prepare(spark)
    out = out_dir or run_folder(spark, "order_documents")
    documents = order_documents(*(read_table(spark, data_dir, t) for t in ("orders", "lineitem", "part")))
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    documents.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(out)
    return spark.read.schema(documents.withColumn("outcome", outcome).schema).parquet(out).filter("outcome = 'accepted'").drop("outcome", "reason")


# ---------------------------------------------------------------- leaderboards

def run_score_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's latest value per event type, placed among all users of that type."""
    prepare(spark)
    events = read_table(spark, data_dir, "events").select(F.col("event_type").alias("board"), "user_id", F.col("value").alias("score"), "ts", "event_id")
    usable = events.dropna(subset=["board", "user_id", "ts", "score"]).filter(~F.isnan("score"))
    return leaderboard(usable, "board", "user_id", "score", ["ts", "event_id"])


# ---------------------------------------------------------------- partition keys

def key_skew(rows: DataFrame, candidates: dict) -> DataFrame:
    """Per candidate key: null rows, distinct keys, and how much the most frequent one holds.

    One scan lists all keys of a row; equal keys are counted before they are shuffled.
    """
    each = rows.select(F.inline(F.array(*[F.struct(F.lit(n).alias("candidate"), k.cast("string").alias("key")) for n, k in candidates.items()])))
    counts = each.groupBy("candidate", "key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.when(F.col("key").isNotNull(), F.col("n"))
    found = counts.groupBy("candidate").agg(F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("null_rows"), F.count("key").alias("distinct_keys"),
                                            F.max(keyed).alias("largest_key_rows"), F.sum(keyed).alias("keyed"))
    names = rows.sparkSession.createDataFrame([(n,) for n in candidates], "candidate string")
    share = F.try_divide(F.col("largest_key_rows"), F.col("keyed"))
    return names.join(found, "candidate", "left").withColumn("largest_share", share).fillna(0).select(
        "candidate", "null_rows", "distinct_keys", "largest_key_rows", "largest_share")


def run_partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    columns = ("order_id", "customer_id", "product", "status", "region", "order_date")
    month = F.concat("customer_id", F.lit("-"), F.substring("order_date", 1, 7))
    return key_skew(order_feed(spark, data_dir), {c: F.col(c) for c in columns} | {"customer_month": month})


# Reference SQL (DuckDB dialect, tables as views under their names) stating what these jobs return; the tests compare.

STAR_SALES_REPORT_SQL = """
SELECT CAST(year(o.o_orderdate) AS INTEGER) AS order_year, p.p_type AS category, r.r_name AS region,
       sum(l.l_extendedprice * (1 - l.l_discount)) AS revenue, sum(l.l_quantity) AS units,
       count(DISTINCT l.l_orderkey) AS order_count
FROM lineitem l LEFT JOIN part p ON p.p_partkey = l.l_partkey LEFT JOIN orders o ON o.o_orderkey = l.l_orderkey
LEFT JOIN customer c ON c.c_custkey = o.o_custkey LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
LEFT JOIN region r ON r.r_regionkey = n.n_regionkey
GROUP BY 1, 2, 3
"""

SCORE_LEADERBOARD_SQL = """
WITH latest AS (
    SELECT event_type AS board, user_id, value AS score FROM events
    WHERE event_type IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
    QUALIFY row_number() OVER (PARTITION BY event_type, user_id ORDER BY ts DESC, event_id DESC, value DESC) = 1)
SELECT board, user_id, score,
       row_number() OVER (PARTITION BY board ORDER BY score DESC, CAST(user_id AS VARCHAR) DESC) AS position
FROM latest
"""

PARTITION_KEY_SKEW_SQL = """
WITH keys AS (
    SELECT unnest(['order_id', 'customer_id', 'product', 'status', 'region', 'order_date', 'customer_month']) AS candidate,
           unnest([order_id, customer_id, product, status, region, order_date,
                   customer_id || '-' || substr(order_date, 1, 7)]) AS key
    FROM order_feed),
n AS (SELECT candidate, key, count(*) AS n FROM keys GROUP BY 1, 2)
SELECT candidate, coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_rows, count(key) AS distinct_keys,
       coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS largest_key_rows,
       coalesce(max(n) FILTER (WHERE key IS NOT NULL) / sum(n) FILTER (WHERE key IS NOT NULL), 0) AS largest_share
FROM n GROUP BY 1
"""
