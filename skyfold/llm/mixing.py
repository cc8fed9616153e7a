"""Mix the sources of a corpus to target weights without repeating any source too often.

Every source gets a share of the mix in proportion to its weight. A source too small for its share is clamped at
the most passes allowed over it, and what it can't take goes to the others by weight, until no target lies above
its clamp: the targets rise together like water until they meet their ceilings. Each source then gives whole
passes over all its documents, and a last part of a pass over documents in a seeded order, so it meets its target
to the word. The last document of that order is taken in part.

The order is a hash of the seed and the document, and each source is dealt into groups by it. Words before a
document are those of earlier groups plus those before it in its own, so no task ever holds a whole source.

Everything is plain DataFrame work. Words stand between blanks. Null and blank texts have size 0 and are never
taken; a null source counts as a source of its own, last in order. Rows repeated in whole share one place in the
order and count each. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.storage import saved
from skyfold.operators.windows import positions
from skyfold.sources.tables import read_table

MOST_PASSES = 3
WEIGHTS = (5, 2, 1)

_BLANKS = " \t\n\x0b\f\r"
_WORD = r"[^\x20\x09-\x0D]+"
_GROUPS = 4096  # parts of a source, so one holds 1/4096 of its documents


def count_words(text: Column) -> Column:
    """Number of words between blanks; 0 for null. Each word becomes one letter, which takes no list of all words."""
    letters = F.regexp_replace(F.ltrim(text, F.lit(_BLANKS)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "w")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    """A text that is never null and orders sources by code point, the null source last."""
    return F.coalesce(F.concat(F.lit("0"), source), F.lit("1"))


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """(source, weight): the weights dealt over the distinct sources in order of code point, again and again."""
    placed = positions(sources.select("source").distinct().withColumn("_key", _source_key(F.col("source"))), [], "_key", "_place")
    return placed.select("source", F.get(F.array(*map(F.lit, weights)), F.col("_place") % len(weights)).alias("weight"))


def water_level(sources: DataFrame, total: int) -> float:
    """Words for each unit of weight at which the targets add up to `total`; sources: weight, ceiling.

    Each pass over the sources clamps those above their ceiling at the level so far and spreads the rest by weight.
    """
    level, clamped = 0.0, -1
    while True:
        full = F.col("ceiling") <= F.col("weight") * F.lit(level)
        held, weight, n = sources.agg(F.coalesce(F.sum(F.when(full, F.col("ceiling"))), F.lit(0)),
                                      F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)), F.count_if(full)).first()
        if n == clamped:
            return level
        if not weight:
            return math.inf
        level, clamped = (total - held) / weight, n


def plan_mix(documents: DataFrame, weights: DataFrame | None = None, total: int | None = None,
             most_passes: int = MOST_PASSES, seed: int = 0) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken): the words that the mix takes of each document.

    `documents` has doc_id, text and source. `weights` has a positive weight for each source, the cycled weights if
    not given; sources without one are left out of the mix. `total` is the number of words wanted, by default those
    of all documents. `taken` counts repeats, so it is up to `most_passes` times the size.
    """
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = saved(documents.select("doc_id", "source", _source_key(F.col("source")).alias("key"), draw.alias("draw"),
                                   count_words(F.col("text")).alias("size"))
                  .withColumn("group", F.pmod("draw", F.lit(_GROUPS))), "mixing")
    groups = saved(sized.groupBy("key", "source", "group").agg(F.sum("size").alias("words")), "mixing")
    sources = groups.groupBy("key", "source").agg(F.sum("words").alias("source_size"))
    weighed = cycled_weights(sources) if weights is None else weights
    weighed = weighed.select(_source_key(F.col("source")).alias("key"), "weight")
    sources = saved(sources.join(weighed, "key", "left").withColumn("ceiling", F.col("source_size") * most_passes), "mixing")
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(sources.filter("weight > 0"), total)
    target = F.when(F.col("weight") > 0, F.least(F.col("ceiling").cast("double"), F.col("weight") * F.lit(level))).otherwise(0.0)
    goals = sources.withColumn("target", target).withColumn("words", F.round("target").cast("long")).selectExpr(
        "key", "source_size", "target", "if(source_size > 0, words div source_size, 0) AS passes",
        "if(source_size > 0, words % source_size, 0) AS rest")
    earlier = Window.partitionBy("key").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    left = groups.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(goals, "key").select(
        "key", "group", "source_size", "target", "passes", (F.col("rest") - F.col("before")).alias("left"))
    within = Window.partitionBy("key", "group").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    part = F.least("size", F.greatest(F.lit(0), F.col("left") - F.coalesce(F.sum("size").over(within), F.lit(0))))
    return sized.join(left, ["key", "group"]).select("doc_id", "source", "size", "source_size", "target",
                                                     (F.col("passes") * F.col("size") + part).alias("taken"))


def mixed_texts(documents: DataFrame, **options) -> DataFrame:
    """(doc_id, source, copy, text): the texts of the mix, one row for each pass over a document.

    A document that the last pass takes in part gives its first words, joined by one blank. The options are those of
    plan_mix. Ids must be unique here.
    """
    plan = plan_mix(documents, **options).filter("taken > 0").select("doc_id", "size", "taken")
    texts = documents.select("doc_id", "source", "text").join(plan, "doc_id")
    copies = texts.withColumn("copy", F.explode(F.expr("sequence(0L, (taken - 1) div size)")))
    left = F.col("taken") - F.col("copy") * F.col("size")
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(_WORD), 0), 1, left.cast("int")), " ")
    return copies.select("doc_id", "source", "copy", F.when(left >= F.col("size"), F.col("text")).otherwise(first_words).alias("text"))


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those of its source, the source's target, and the words that the mix takes."""
    return plan_mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
