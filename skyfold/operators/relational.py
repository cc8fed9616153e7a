"""Newest row per key, null counts, merging of partial aggregates, and splitting rows by rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest (nulls lowest).

    Done as a hash aggregate of ``max(struct(order..., rest...))``: it combines
    partially before the shuffle and never sorts a whole key's rows, so a hot
    key costs no more than a cold one.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)


def null_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Nulls per column, all in one scan."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def merge_partials(windows: DataFrame, by: list[str], count: str = "order_count",
                   total: str = "total_revenue") -> DataFrame:
    """Final stage over window outputs: add counts and totals, average = total / count (0 if none)."""
    return windows.groupBy(*by).agg(
        F.sum(count).cast("long").alias("orders"),
        F.sum(total).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("windows"),
    ).withColumn("avg_order_value", F.coalesce(F.try_divide("revenue", "orders"), F.lit(0.0)))


def split_valid(df: DataFrame, rules: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Rows passing every rule, and the other rows with the names of the rules they fail.

    A rule that evaluates to null counts as failed. Both outputs come from one
    tagged projection, so the input is scanned once per output, never joined.
    """
    failed = F.filter(F.array(*[F.when(~F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]),
                      lambda x: x.isNotNull())
    tagged = df.withColumn("failed_rules", failed)
    return (tagged.filter(F.size("failed_rules") == 0).drop("failed_rules"),
            tagged.filter(F.size("failed_rules") > 0))
