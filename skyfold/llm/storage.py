"""Intermediate tables of the text operators, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyfold.session import run_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write `df` once below the session's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, never a recomputation, and plans that
    use the table twice see the same rows. What was shuffled for the table is deleted once it is written, so a
    job with many steps needs the scratch disk of its largest step only.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def with_plain_names(df: DataFrame, *keep: str) -> DataFrame:
    """The table with numbers for names, but for the columns in `keep`, so that names of added columns never clash.

    `.toDF(*df.columns)` gives the names back.
    """
    return df.toDF(*[c if c in keep else f"column_{i}" for i, c in enumerate(df.columns)])
