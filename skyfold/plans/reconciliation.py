"""Compare the orders that the event stream built with those that the order files built."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.plans.versioned import ORDERS_MERGE_BATCH_SQL, run_orders_merge_batch
from skyfold.streaming.orders import APPLY_ORDER_EVENTS_SQL, run_apply_order_events


def reconcile(stream: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per order on either side: both statuses and whether they agree, but for case and outer spaces."""
    side = lambda rows, name: rows.select("order_id", F.struct(F.col("status").alias("status")).alias(name))
    tidy = lambda name: F.lower(F.trim(F.col(f"{name}.status")))
    result = (F.when(F.col("batch").isNull(), "stream_only").when(F.col("stream").isNull(), "batch_only")
              .when(tidy("stream").eqNullSafe(tidy("batch")), "match").otherwise("differs"))
    return side(stream, "stream").join(side(batch, "batch"), "order_id", "full").select(
        "order_id", F.col("stream.status").alias("stream_status"), F.col("batch.status").alias("batch_status"), result.alias("result"))


def run_stream_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile(run_apply_order_events(spark, data_dir), run_orders_merge_batch(spark, data_dir))


# Reference SQL (DuckDB dialect, tables as views under their names); the tests compare the job's result with it.

STREAM_BATCH_RECONCILIATION_SQL = f"""
SELECT coalesce(s.order_id, b.order_id) AS order_id, s.status AS stream_status, b.status AS batch_status,
       CASE WHEN b.order_id IS NULL THEN 'stream_only' WHEN s.order_id IS NULL THEN 'batch_only'
            WHEN lower(trim(s.status)) IS NOT DISTINCT FROM lower(trim(b.status)) THEN 'match' ELSE 'differs' END AS result
FROM ({APPLY_ORDER_EVENTS_SQL}) s FULL JOIN ({ORDERS_MERGE_BATCH_SQL}) b ON b.order_id = s.order_id
"""
