"""Joins: star joins, anti and semi joins, range joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Attach the columns of dimensions (table, key in the fact, key in the table); no fact row is lost.

    A null or unknown key gives nulls. Rows with a null key are dealt out over all tasks by their other values, as
    they match nothing anyway; adaptive execution splits frequent keys.
    """
    for dim, key, dim_key in dims:
        rows = fact.withColumn("_spread", F.when(F.col(key).isNull(), F.hash(*fact.columns)).otherwise(0))
        table = dim.withColumnRenamed(dim_key, "_dim_key").withColumn("_dim_spread", F.isnull("_dim_key").cast("int"))
        fact = rows.join(table, (F.col(key) == F.col("_dim_key")) & (F.col("_spread") == F.col("_dim_spread")), "left").drop(
            "_spread", "_dim_spread", "_dim_key")
    return fact


def point_in_time(facts: DataFrame, versions: DataFrame, key: str, at: Column,
                  valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Attach to each fact the version of its key valid at time ``at``.

    A version holds for valid_from <= at < valid_to (an open valid_to never
    ends). Facts with no such version keep null version columns (left join).
    The join is on the key plus a range test, so Spark plans a sort-merge or
    hash join on the key; a hot key meets only its own few versions.
    """
    v = versions.withColumnRenamed(key, "_pit_key")
    cond = ((F.col("_pit_key") == facts[key]) & (at >= F.col(valid_from))
            & (F.col(valid_to).isNull() | (at < F.col(valid_to))))
    return facts.join(v, cond, "left").drop("_pit_key")


def intervals(snapshots: DataFrame, key: str, ts: str, valid_from: str = "valid_from",
              valid_to: str = "valid_to") -> DataFrame:
    """Turn dated snapshots into [valid_from, valid_to) intervals per key (one per snapshot)."""
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(ts)
    return snapshots.withColumn(valid_from, F.col(ts)).withColumn(valid_to, F.lead(ts).over(w))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where null matches null; the key columns appear once, from the left."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    if not keys:
        return left.crossJoin(renamed)
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def ancestors(scopes: DataFrame, id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """Every (scope, ancestor-or-self, distance) pair of a scope tree; ids compared case-insensitively.

    One join per tree level walks all chains up at once, so the rounds equal
    the tree depth (a handful for management groups, subscriptions, groups
    and resources). Each round is checkpointed. Rounds end when no new pair
    appears, so a cycle gives each of its members once.
    """
    nodes = scopes.select(F.lower(id_col).alias("_id"), F.lower(parent_col).alias("_parent")).distinct()
    links = nodes.filter(F.col("_parent").isNotNull()).select(F.col("_id").alias("_from"), F.col("_parent").alias("_to"))
    pairs = nodes.select(F.col("_id").alias("scope"), F.col("_id").alias("ancestor"), F.lit(0).alias("distance"))
    frontier = pairs.checkpoint()
    while True:
        step = frontier.join(links, F.col("ancestor") == F.col("_from")).select(
            "scope", F.col("_to").alias("ancestor"), (F.col("distance") + 1).alias("distance")).join(pairs, ["scope", "ancestor"], "left_anti").checkpoint()
        if step.limit(1).count() == 0:
            break
        pairs = pairs.unionByName(step)
        frontier = step
    return pairs


def inherited_assignments(scopes: DataFrame, assignments: DataFrame, scope_col: str = "scope",
                          id_col: str = "id", parent_col: str = "parent_id") -> DataFrame:
    """Assignments that apply to each scope: its own and those of every ancestor, with the distance."""
    pairs = ancestors(scopes, id_col, parent_col)
    keyed = assignments.withColumn("_at", F.lower(scope_col))
    return pairs.join(keyed, F.col("ancestor") == F.col("_at")).drop("_at").withColumnRenamed(
        "ancestor", "inherited_from")
