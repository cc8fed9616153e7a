"""Lake layout jobs: raw landing zones, additive schema evolution, compaction and clustering.

Each job writes below a run folder of the shared checkpoint root and returns
the table as read back, so what it returns is what later readers see.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyfold.functions.casts import finite_float
from skyfold.operators.joins import intervals, point_in_time
from skyfold.operators.tables import check_additive
from skyfold.operators.windows import positions
from skyfold.plans.orders import BUSINESS_COLUMNS, ROWS_PER_FILE, order_feed, typed_copy
from skyfold.plans.customers import snapshots
from skyfold.session import prepare, run_folder
from skyfold.sources.tables import all_string_schema, spread_for_folders


# ---------------------------------------------------------------- raw landing

# Doubled quotes and quoted line breaks keep any text; a null is an empty field and empty text a quoted one.
LANDED_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def land_batches(raw: DataFrame, zone: str, source: str = "order_feed", schema_version: str = "v1") -> DataFrame:
    """Write each landing day's rows unchanged as header CSV under year=/month=/day= folders.

    The manifest (one row per batch) goes to ``_manifests`` beside the batch
    folders, partitioned the same way; the leading underscore keeps it out of
    scans of the raw zone.
    """
    day = F.to_date("landed_at")
    batches = raw.withColumn("batch_date", day).withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)})
    (spread_for_folders(batches.drop("batch_date"), ["year", "month", "day"]).write.mode("overwrite")
     .options(**LANDED_TEXT, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .partitionBy("year", "month", "day").csv(zone))
    manifest = batches.groupBy("batch_date", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("record_count")).select(
        "batch_date", F.lit(source).alias("source"), "record_count",
        F.lit(schema_version).alias("schema_version"),
        F.array(*[F.lit(c) for c in BUSINESS_COLUMNS]).alias("columns"), "year", "month", "day")
    spread_for_folders(manifest, ["year", "month", "day"]).write.mode("overwrite") \
        .partitionBy("year", "month", "day").json(f"{zone}/_manifests")
    return read_manifests(raw.sparkSession, zone)


def read_manifests(spark: SparkSession, zone: str) -> DataFrame:
    schema = "batch_date date, source string, record_count bigint, schema_version string, columns array<string>"
    return spark.read.schema(schema).json(f"{zone}/_manifests").select(*[c.split()[0] for c in schema.split(", ")])


def read_landed(spark: SparkSession, zone: str) -> DataFrame:
    """The landed rows as text, exactly as they were, with the day of their batch."""
    schema = all_string_schema([*BUSINESS_COLUMNS, "source_file", "landed_at"]).add("year", "integer").add("month", "integer").add("day", "integer")
    # An empty field reads as this mark, which stands for null; quoted empty text stays empty.
    rows = spark.read.schema(schema).options(**LANDED_TEXT, multiLine=True, nullValue="\u0001").csv(zone)
    return rows.select(F.make_date("year", "month", "day").alias("batch_date"), *BUSINESS_COLUMNS)


def restore(spark: SparkSession, zone: str, out: str) -> DataFrame:
    """Rebuild the raw rows from the landed files alone; an error names batches whose row count is not the manifest's."""
    read_landed(spark, zone).write.mode("overwrite").parquet(out)
    rows = spark.read.parquet(out)
    counts = rows.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows_read"))
    compared = read_manifests(spark, zone).join(counts, "batch_date", "full").filter("NOT rows_read <=> record_count").orderBy("batch_date")
    wrong = [f"{r['batch_date']}: {r['rows_read']} of {r['record_count']}" for r in compared.limit(20).collect()]
    if wrong:
        raise RuntimeError("batches differ from their manifests: " + "; ".join(wrong))
    return rows


def run_raw_zone_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    out = run_folder(spark, "raw_zone_restore")
    land_batches(order_feed(spark, data_dir), f"{out}/zone")
    return restore(spark, f"{out}/zone", f"{out}/rows")


def run_raw_batch_landing(spark: SparkSession, data_dir: str, zone: str | None = None) -> DataFrame:
    prepare(spark)
    return land_batches(order_feed(spark, data_dir), zone or run_folder(spark, "raw_landing"))


# ---------------------------------------------------------------- schema evolution

def evolving_rows(raw: DataFrame) -> DataFrame:
    return raw.select("order_id", "product", finite_float("amount").alias("amount"), "order_date", "landed_at")


def append_with_new_column(spark: SparkSession, path: str, old: DataFrame, new: DataFrame,
                           partition_by: str) -> DataFrame:
    """Write ``old`` as version 0, append ``new`` (which may add nullable columns), read merged.

    Version 0's files are never rewritten: the append only adds files, and
    readers merge the Parquet footers' schemas.
    """
    check_additive(old, new)
    spread_for_folders(old, [partition_by]).write.mode("overwrite").partitionBy(partition_by).parquet(path)
    spread_for_folders(new, [partition_by]).write.mode("append").partitionBy(partition_by).parquet(path)
    merged = StructType([f for f in old.schema.fields] + [f for f in new.schema.fields if f.name not in old.columns])
    # Partition values are read with the declared type, never re-inferred from folder names.
    return spark.read.schema(merged).option("mergeSchema", True).parquet(path)


def run_schema_evolution_append(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc),
                                path: str | None = None) -> DataFrame:
    prepare(spark)
    raw = order_feed(spark, data_dir)
    old = evolving_rows(raw.filter(F.col("landed_at") < F.lit(cutoff))).drop("landed_at")
    late = raw.filter(F.col("landed_at") >= F.lit(cutoff)).withColumn("_land_day", F.to_date("landed_at"))
    versions = intervals(snapshots(spark, data_dir).select("customer_id", "segment", "snapshot_date"),
                         "customer_id", "snapshot_date")
    tiered = point_in_time(late, versions, "customer_id", F.col("_land_day"))
    new = tiered.select("order_id", "product", finite_float("amount").alias("amount"), "order_date",
                        F.col("segment").alias("customer_tier"))
    out = append_with_new_column(spark, path or f"{run_folder(spark, 'evolving_orders')}/orders", old, new, "product")
    return out.select("order_id", "product", "amount", "order_date", "customer_tier")


# ---------------------------------------------------------------- compaction

def file_stats(df: DataFrame) -> DataFrame:
    """Rows per data file of a scanned table (one small row per file)."""
    return df.groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("rows"))


def compact(table: DataFrame, dest: str, rows_per_file: int = 1_000_000) -> dict:
    """Rewrite a scanned table into ceil(rows / rows_per_file) files, never more than it had.

    Files are also cut at rows_per_file rows by the writer, so no file exceeds
    the cap even if the round-robin spread is uneven.
    """
    stats = file_stats(table).agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows")).first()
    files_before, rows = stats["files"], stats["rows"] or 0
    target = max(1, min(files_before, math.ceil(rows / rows_per_file)))
    table.repartition(target).write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(dest)
    return {"files_before": files_before, "rows": rows, "files_target": target}


def run_compact_small_files(spark: SparkSession, data_dir: str, rows_per_file: int = 1_000_000,
                            out_dir: str | None = None) -> DataFrame:
    """Land the typed copy as one file per source file, then compact it."""
    prepare(spark)
    out = out_dir or run_folder(spark, "compact")
    copy = typed_copy(order_feed(spark, data_dir))
    # Hash partitioning on source_file puts each source file's rows in one
    # task, and partitionBy gives each its own folder: one small file apiece.
    copy.repartition("source_file").write.mode("overwrite").partitionBy("source_file").parquet(f"{out}/small")
    small = spark.read.schema(copy.schema).parquet(f"{out}/small").select(*copy.columns)
    report = compact(small, f"{out}/compacted", rows_per_file)
    spark.createDataFrame([report]).write.mode("overwrite").json(f"{out}/_report")
    return spark.read.parquet(f"{out}/compacted").select(*copy.columns)


# ---------------------------------------------------------------- clustering

def interleave_bits(x: Column, y: Column, bits: int = 16) -> Column:
    """Z-order (Morton) value of two non-negative integers: their bits interleaved."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(x, i).bitwiseAND(1).cast("long"), 2 * i))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(y, i).bitwiseAND(1).cast("long"), 2 * i + 1))
    return z


def cluster(df: DataFrame, date_col: str, key_col: str, files: int) -> DataFrame:
    """Lay rows out in Z-order of (date, key) so each file spans a narrow range of both.

    Both columns are replaced by the rank of their value among the distinct
    ones, stretched over 65,536 steps, so that neither outweighs the other.
    Range partitioning on the Z value cuts the curve into ``files`` pieces.
    """
    coded = df
    for col, name in ((date_col, "_date_step"), (key_col, "_key_step")):
        # Values are distinct, so a value's exact position is its dense rank (nulls first).
        ranked = positions(df.select(col).distinct(), [], col, "_rank")
        n = ranked.count()
        steps = ranked.select(F.col(col).alias("_value"), F.floor(F.col("_rank") * 65536 / max(n, 1)).alias(name))
        coded = coded.join(steps, F.col(col).eqNullSafe(F.col("_value")), "left").drop("_value")
    z = interleave_bits(F.col("_date_step"), F.col("_key_step"))
    return coded.withColumn("_z", z).repartitionByRange(files, "_z").sortWithinPartitions("_z") \
        .drop("_z", "_date_step", "_key_step")


def run_cluster_orders(spark: SparkSession, data_dir: str, files: int | None = None, out_dir: str | None = None) -> DataFrame:
    from skyfold.plans.versioned import TABLE_COLUMNS, as_of_version, build_table
    prepare(spark)
    table = as_of_version(spark, build_table(spark, data_dir)).select(*TABLE_COLUMNS)
    out = out_dir or run_folder(spark, "clustered_orders")
    files = files or 8 + table.count() // ROWS_PER_FILE
    cluster(table, "order_date", "product", files).write.mode("overwrite").parquet(f"{out}/orders")
    return spark.read.parquet(f"{out}/orders").select(*TABLE_COLUMNS)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# lake jobs return; the tests compare the Spark jobs with them.

SCHEMA_EVOLUTION_APPEND_SQL = """
WITH f AS (
    SELECT *, CASE WHEN isfinite(TRY_CAST(trim(amount) AS DOUBLE)) THEN TRY_CAST(trim(amount) AS DOUBLE) END AS amt,
           row_number() OVER () AS rid
    FROM order_feed),
snaps AS (SELECT DISTINCT customer_id, snapshot_date, segment FROM customer_snapshots),
late AS (
    SELECT f.order_id, f.product, f.amt AS amount, f.order_date, s.segment AS customer_tier
    FROM f LEFT JOIN snaps s ON s.customer_id = f.customer_id AND s.snapshot_date <= CAST(f.landed_at AS DATE)
    WHERE f.landed_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY f.rid ORDER BY s.snapshot_date DESC NULLS LAST) = 1)
SELECT order_id, product, amt AS amount, order_date, CAST(NULL AS VARCHAR) AS customer_tier
FROM f WHERE landed_at < TIMESTAMPTZ '2024-02-01 00:00:00+00'
UNION ALL
SELECT * FROM late
"""

RAW_BATCH_LANDING_SQL = """
SELECT CAST(landed_at AS DATE) AS batch_date, 'order_feed' AS source, count(*) AS record_count, 'v1' AS schema_version,
       ['order_id', 'customer_id', 'product', 'amount', 'quantity', 'order_date', 'status', 'region'] AS columns
FROM order_feed GROUP BY 1
"""

RAW_ZONE_RESTORE_SQL = """
SELECT CAST(landed_at AS DATE) AS batch_date, order_id, customer_id, product, amount, quantity, order_date, status, region
FROM order_feed
"""
