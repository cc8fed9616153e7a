"""Keyed upserts, changes in stored tables, additive schema evolution and type 2 history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.sources.tables import stored_once


def upsert(target: DataFrame, source: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Merge source into target on keys.

    A matched key takes only ``update_cols`` from the source (a source null
    overwrites: the side is chosen by the match flag, not by coalesce); other
    columns keep the target's values. Unmatched source rows are inserted whole.
    Source keys must be unique.
    """
    t = target.withColumn("_in_t", F.lit(True))
    s = source.select(*[F.col(c).alias(f"_s_{c}") if c not in keys else F.col(c) for c in source.columns]) \
        .withColumn("_in_s", F.lit(True))
    joined = t.join(s, keys, "full_outer")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols and f"_s_{c}" in s.columns:
            cols.append(F.when(F.col("_in_s"), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        elif f"_s_{c}" in s.columns:
            cols.append(F.when(F.col("_in_t"), F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def rewrite_folders(spark: SparkSession, path: str, folder: str, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> int:
    """Change a stored table partitioned by one column, rewriting only the folders in ``touched``; return how many.

    The new rows are complete before any folder is replaced. Each touched folder must keep a row, as a folder without
    new rows stays as it was; a hash of the key as partition column sees to that if some row of each key stays.
    """
    names = [r[0] for r in touched.select(folder).distinct().collect()]  # as many as the table has folders, at most
    if names:
        rows = stored_once(change(spark.read.parquet(path).filter(F.col(folder).isin(names))), "rewrite")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(folder).parquet(path)
    return len(names)


def delete_stored(spark: SparkSession, path: str, folder: str, doomed: DataFrame) -> int:
    """Delete the rows whose keys are in ``doomed`` (the partition column and the key columns)."""
    return rewrite_folders(spark, path, folder, doomed, lambda rows: rows.join(doomed, doomed.columns, "left_anti"))


def update_stored(spark: SparkSession, path: str, folder: str, where: Column, **values: Column) -> int:
    """Set columns on the rows that match; other rows keep their values."""
    hit = F.coalesce(where, F.lit(False))
    return rewrite_folders(spark, path, folder, spark.read.parquet(path).filter(where), lambda rows: rows.withColumns(
        {c: F.when(hit, v).otherwise(F.col(c)) for c, v in values.items()}))


def check_additive(old: DataFrame, new: DataFrame) -> None:
    """Raise if a column present in both schemas changes its type."""
    before = {f.name: f.dataType for f in old.schema.fields}
    for f in new.schema.fields:
        if f.name in before and before[f.name] != f.dataType:
            raise TypeError(f"column {f.name} changes type {before[f.name].simpleString()} -> {f.dataType.simpleString()}")


def scd2(snapshots: DataFrame, keys: list[str], tracked: list[str], ts: str,
         valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Type 2 history: one row per stretch of unchanged tracked values.

    A version starts at a key's first snapshot and wherever a tracked value
    differs (null-safe) from the previous snapshot; valid_to is the next
    version's start, is_current marks the last.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = snapshots.withColumn("_first", F.row_number().over(w) == 1).withColumn("_chg", changed) \
        .filter(F.col("_first") | F.col("_chg"))
    w2 = Window.partitionBy(*keys).orderBy(ts)
    return starts.select(
        *keys, *tracked, F.col(ts).alias(valid_from),
        F.lead(ts).over(w2).alias(valid_to),
    ).withColumn("is_current", F.col(valid_to).isNull())
