"""Connected components of large graphs by joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge to another; `root` is the smallest node of its component.

    `edges` has two columns of one orderable type. Alternating large-star and small-star steps re-link each
    node to smaller ones until every component is a star around its root: a few passes, even for long
    chains, and never more links than there were edges. Nulls and loops are ignored.
    """
    a, b = map(F.col, edges.columns[:2])
    links = saved(edges.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "components")
    state = _state(links)
    while True:
        both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).union(links.select("low", "high"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("high"), F.col("m").alias("low"))
        nearest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(nearest, "high")
        links = saved(small.select("high", F.col("m").alias("low")).union(small.filter("low > m").select("low", "m")).distinct(), "components")
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
