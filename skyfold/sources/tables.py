"""Scans, sinks and file utilities.

Every reader declares its schema (no inference), so a scan is cheap to plan
and a changed file fails loudly instead of silently retyping a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyfold.session import run_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one source table stored as ``<data_dir>/<name>.parquet``, with a declared schema if given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a source table as a file stream (the table file is the first arrival)."""
    base = data_dir.rstrip("/")
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A one-character class turns the file name into a glob, which the file
    # stream source accepts below a directory base path.
    return reader.parquet(f"{base}/{name}.parque[t]")


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """Write `df` below the shared checkpoint folder and read it back.

    Everything built on the result sees the same rows, and a lost executor costs a re-read.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def all_string_schema(names: list[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def spread_for_folders(df: DataFrame, by: list[str], tasks: int | None = None) -> DataFrame:
    """Arrange rows for a write partitioned by ``by``: each task takes a contiguous range of
    folders, and a folder holding very many rows is split over several tasks.

    Range partitioning on (by..., a hash of the row) keeps the number of
    files per folder small without funnelling a large folder into one task;
    the hash makes the split deterministic, so a retried task writes the same
    rows.
    """
    n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(c) for c in by], F.xxhash64(*[F.col(c) for c in df.columns]))


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite",
                      fmt: str = "parquet", **options: str) -> None:
    """Write a table partitioned by columns.

    Rows are first range-partitioned on the partition columns (see
    spread_for_folders), so each task writes few folders and a large folder
    is written by several tasks.
    """
    (
        spread_for_folders(df, by)
        .write.mode(mode)
        .format(fmt)
        .options(**options)
        .partitionBy(*by)
        .save(path)
    )


def copy_counted(df: DataFrame, path: str, compression: str = "snappy") -> dict:
    """Write columnar files and return the rows read and written by the write."""
    seen = Observation("copy")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option(
        "compression", compression).parquet(path)
    written = df.sparkSession.read.parquet(path).count()
    return {"rows_read": seen.get["rows"], "rows_written": written}


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              **props: str) -> DataFrame:
    """Read a database table, split into ranges of a numeric column when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
               **props: str) -> None:
    """Batch-insert rows into a database table."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).options(**props).mode(mode).save())


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)
