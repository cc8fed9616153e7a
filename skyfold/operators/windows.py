"""Window operators: running totals, rolling means, ranks, places in an order, previous rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfold.operators.joins import join_null_safe
from skyfold.sources.tables import stored_once


def running_total(df: DataFrame, x: str, by: list[str], order: list[str], name: str) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(x).over(w))


def rolling_avg(df: DataFrame, x: str, by: list[str], order: list[str], name: str, rows: int = 7) -> DataFrame:
    """Mean of this row and the rows-1 before it, whatever the gaps between them."""
    w = Window.partitionBy(*by).orderBy(*order).rowsBetween(-(rows - 1), Window.currentRow)
    return df.withColumn(name, F.avg(F.col(x).cast("double")).over(w))


def rank_within(df: DataFrame, x: str, by: list[str], name: str) -> DataFrame:
    """Descending rank within a group, with gaps after ties."""
    return df.withColumn(name, F.rank().over(Window.partitionBy(*by).orderBy(F.col(x).desc())))


def recency(df: DataFrame, by: list[str], ts: str, name: str = "recency") -> DataFrame:
    """1 for the newest row of each group, 2 for the next and so on; times must differ within a group."""
    return positions(df, by, ts, "_place", descending=True).withColumn(name, (F.col("_place") + 1).cast("int")).drop("_place")


def leaderboard(df: DataFrame, board: str, member: str, score: str, latest_by: list[str]) -> DataFrame:
    """Every member's latest score on each board, and its place from 1 for the highest.

    The latest row is the greatest by ``latest_by``, then by score. Equal scores are placed by the member's name
    as text, greatest first.
    """
    latest = df.groupBy(board, member).agg(F.max(F.struct(*latest_by, score)).alias("_last")).select(board, member, f"_last.{score}")
    placed = positions(latest.withColumn("_order", F.struct(score, F.col(member).cast("string"))), [board], "_order", descending=True)
    return placed.select(board, member, score, (F.col("position") + 1).alias("position"))


def prefix_max(df: DataFrame, key: str, seq: str, value: str, name: str, chunk: int = 1 << 16) -> DataFrame:
    """Greatest ``value`` of all rows with a smaller ``seq`` in the same key (null for the first).

    A parallel prefix scan: rows are cut into fixed ranges of ``seq`` so no task
    holds a whole key. Step 1 takes each range's maximum; step 2 carries the
    maximum of all earlier ranges (a small table: one row per range); step 3
    finishes inside each range with a running window. Rows with equal ``seq``
    share one value and never see each other.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(seq) / F.lit(chunk)).cast("long"))
    per_chunk = chunked.groupBy(key, "_chunk").agg(F.max(value).alias("_chunk_max"))
    carried = per_chunk.withColumn(
        "_before",
        F.max("_chunk_max").over(Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
    ).select(key, "_chunk", "_before")
    inner = Window.partitionBy(key, "_chunk").orderBy(seq).rangeBetween(Window.unboundedPreceding, -1)
    return (
        chunked.join(carried, [key, "_chunk"], "left")
        .withColumn("_inner", F.max(value).over(inner))
        .withColumn(name, F.greatest("_before", "_inner"))
        .drop("_chunk", "_before", "_inner")
    )


def in_ranges(df: DataFrame, by: list[str], order: str, descending: bool = False) -> DataFrame:
    """The rows sorted by group and ``order`` and cut into ranges of like size, with their range and row number.

    Spark samples the values themselves to place the cuts, so long tails, common prefixes and large groups
    all give ranges of about equal size; only rows equal in every order column stay together. The result is
    stored, so all later steps agree on the cuts.
    """
    keys = [*map(F.col, by), F.col(order).desc() if descending else F.col(order)]
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_row", F.monotonically_increasing_id())
    # The upper bits of the row number hold the partition that wrote the row.
    return stored_once(rows, "ranges").withColumn("_range", F.shiftright("_row", 33))


def positions(df: DataFrame, by: list[str], order: str, name: str = "position", descending: bool = False) -> DataFrame:
    """0-based position of each row within its group in ``order`` (exact; nulls first, or last if descending).

    ``order`` should order a group's rows totally (add a unique tie-breaker). A group may span many ranges
    (see in_ranges), each numbered by its own task; a small table of range sizes gives where each one starts.
    """
    ranges = in_ranges(df, by, order, descending)
    sizes = ranges.groupBy(*by, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*by, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return join_null_safe(ranges, starts, [*by, "_range"]).withColumn(name, F.col("_row") + F.col("_shift")).drop("_row", "_range", "_shift")


def previous_in_order(df: DataFrame, by: list[str], order: list[str], cols: list[str],
                      prefix: str = "previous_") -> DataFrame:
    """Attach the columns of the row just before each row within its group (null for the first).

    ``order`` must order the rows of a group totally (add a unique tie-breaker).
    Rather than sorting a whole group in one task, each row gets its exact
    position (see positions) and is joined to the row one position earlier;
    that join is keyed on (group, position), which no hot group can skew.
    """
    ordered = df.withColumn("_ord", F.struct(*order))
    numbered = positions(ordered, by, "_ord", "_pos").drop("_ord")
    renamed = {b: f"_pkey{i}" for i, b in enumerate(by)}
    earlier = numbered.select(
        *[F.col(b).alias(k) for b, k in renamed.items()], (F.col("_pos") + 1).alias("_ppos"),
        *[F.col(c).alias(f"{prefix}{c}") for c in cols])
    cond = [F.col("_pos") == F.col("_ppos")] + [F.col(b).eqNullSafe(F.col(k)) for b, k in renamed.items()]
    return numbered.join(earlier, cond, "left").drop("_ppos", *renamed.values())


def first_k(df: DataFrame, by: list[str], value: str, k: int, name: str, buckets: int = 64) -> DataFrame:
    """Per group, the sorted array of its k smallest values of ``value`` (nulls left out).

    Each group is split into hash buckets of its rows; every bucket keeps its
    k smallest values, and the group's k smallest are among those at most
    k * buckets candidates. No task ever holds more than one bucket of a group.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*by, value).withColumn(
        "_b", F.pmod(F.xxhash64(F.col(value)), F.lit(buckets)))
    w = Window.partitionBy(*by, "_b").orderBy(value)
    candidates = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).drop("_r", "_b")
    return candidates.groupBy(*by).agg(F.slice(F.sort_array(F.collect_list(value)), 1, k).alias(name))


def rank_desc(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """Descending rank of a non-null numeric column with gaps after ties (SQL RANK), over the whole table.

    A global window would sort every row in one task; instead each row gets
    its exact global position (see positions) and a tie group's rank is its
    first position + 1, taken from a table with one row per distinct value.
    """
    keyed = df.withColumn("_neg", -F.col(value))
    pos = positions(keyed, [], "_neg", "_rpos")
    first = pos.groupBy("_neg").agg(F.min("_rpos").alias("_first"))
    return pos.join(first, "_neg").withColumn(name, (F.col("_first") + 1).cast("int")).drop("_neg", "_rpos", "_first")


def order_statistics(df: DataFrame, by: list[str], x: str, fractions: dict[str, float],
                     rule: str = "disc") -> DataFrame:
    """Exact percentiles of the non-null ``x`` per group, without gathering a group in one task.

    rule 'disc': the smallest value with at least a fraction p of the values
    <= it (0-based position ceil(n * p) - 1, as percentile_disc); rule
    'floor': the value at position min(floor(n * p), n - 1). Each wanted
    position (see positions) is picked out by one aggregate.
    """
    rows = df.filter(F.col(x).isNotNull()).select(*by, x)
    counted = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
    pos = positions(rows, by, x, "_pos")
    # Without groups the count table is a single row.
    pos = join_null_safe(pos, counted, by) if by else pos.crossJoin(F.broadcast(counted))
    n = F.col("_n")
    if rule == "disc":
        targets = {k: F.greatest(F.ceil(n * F.lit(p)) - 1, F.lit(0)) for k, p in fractions.items()}
    elif rule == "floor":
        targets = {k: F.least(F.floor(n * F.lit(p)), n - 1) for k, p in fractions.items()}
    else:
        raise ValueError(f"unknown percentile rule {rule}")
    return pos.groupBy(*by).agg(*[F.max(F.when(F.col("_pos") == t, F.col(x))).alias(k) for k, t in targets.items()])
