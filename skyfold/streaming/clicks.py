"""Running click counts of short links.

Clicks already counted are remembered in the stream's own state, partitioned by click and kept on disk, so no batch
reads earlier clicks again. Each batch adds its counts to a folder of its own; a repeated batch replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.session import prepare, run_folder
from skyfold.sources.tables import read_table, stream_table
from skyfold.streaming.events import is_json_object
from skyfold.streaming.runner import run_until_caught_up

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def new_clicks(events: DataFrame) -> DataFrame:
    """(event_id, code): every click once, whenever it comes again."""
    code = F.when(is_json_object("props"), F.get_json_object("props", "$.k"))
    return events.filter("event_type = 'click'").select("event_id", code.alias("code")).dropna().dropDuplicates(["event_id", "code"])


def start_click_counts(spark: SparkSession, data_dir: str, out_dir: str, trigger: dict | None = None):
    """Count new clicks per code below out_dir/counts; a later call with the same folder goes on where this one ended."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("code").agg(F.count(F.lit(1)).alias("clicks")).write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}")

    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ON_DISK)
    try:
        return run_until_caught_up(new_clicks(stream_table(spark, data_dir, "events")), "link_clicks", f"{out_dir}/checkpoint",
                                   handler=handle, trigger=trigger)
    finally:
        spark.conf.set(_STORE, before)


def click_totals(spark: SparkSession, pages: DataFrame, out_dir: str) -> DataFrame:
    """Every page with its clicks so far; codes that no page has are left out."""
    counts = spark.read.schema("code string, clicks long").parquet(f"{out_dir}/counts/batch=*")
    totals = counts.groupBy("code").agg(F.sum("clicks").alias("clicks"))
    return pages.join(totals, F.col("page_id").cast("string") == F.col("code"), "left").select(
        "page_id", "url", F.coalesce("clicks", F.lit(0)).alias("clicks"))


def run_link_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    out = run_folder(spark, "link_clicks")
    start_click_counts(spark, data_dir, out)
    return click_totals(spark, read_table(spark, data_dir, "pages"), out)


# Reference SQL (DuckDB dialect, tables as views under their names); the tests compare the stream's result with it.

LINK_CLICKS_SQL = """
SELECT p.page_id, p.url, count(DISTINCT e.event_id) AS clicks
FROM pages p LEFT JOIN events e
  ON e.event_type = 'click' AND json_extract_string(e.props, '$.k') = CAST(p.page_id AS VARCHAR)
GROUP BY 1, 2
"""
