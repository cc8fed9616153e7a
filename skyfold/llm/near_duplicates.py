"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is its set of five-word sequences, each weighted by 1 + ln(occurrences). The sequences race for 96
registers: each arrives at random registers after exponential waits that shrink with its weight, the first
arrival wins a register, and the race ends when no later arrival can win. Two texts agree in a register with
the probability Jaccard similarity of their weighted sets.

Bands of four registers put texts into buckets. In each bucket all texts are first compared with one of
them, so a large group of copies costs one comparison for each member. Texts that are still in different groups
after that meet only through one of their rarest sequences, and only if enough others are left to make them
similar. A link holds if the exact Jaccard similarity of the two sets is
at least 0.8. A pair that similar shares no bucket about once in 300,000 cases.

Equal texts are one text throughout. Null texts are alike to nothing. Texts without a word are alike to
equal texts only. Shorter texts than five words are one sequence. Repeated rows get equal results, and an
empty table an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.graph import connected_components
from skyfold.llm.hashing import scrambled, word_hashes, word_sequences
from skyfold.llm.storage import saved, with_plain_names
from skyfold.sources.tables import read_table

WORDS = 5
SIMILAR = 0.8
BANDS, ROWS = 24, 4
_REGISTERS = BANDS * ROWS
# One bit of each register makes a sketch of 96 bits. Texts alike by 0.8 differ in 10 of them, give or take 3.
_MOST_BITS = 28
_U = np.uint64
_BAND_PLACES = (np.random.default_rng(23).integers(1, 2**63, (BANDS, ROWS), dtype="u8") << _U(1)) | _U(1)


def probability_minhash(elements: np.ndarray, weights: np.ndarray, registers: int = _REGISTERS) -> np.ndarray:
    """The element that wins each register; there are 2,048 registers at most."""
    best, winner = np.full(registers, np.inf), np.zeros(registers, "u8")
    racing, clock, turn = np.arange(len(elements)), np.zeros(len(elements)), 0
    while len(racing):
        # Few elements take many turns at once; an element's arrivals depend on itself and the turn alone.
        turns = np.arange(turn, turn + max(1, 256 // len(racing)), dtype="u8")
        drawn = scrambled(elements[racing][:, None] ^ scrambled(turns + _U(1))[None, :])
        waits = -np.log(((drawn >> _U(11)).astype("f8") + 0.5) * 2.0**-53) / weights[racing][:, None]
        arrival = clock[racing][:, None] + np.cumsum(waits, axis=1)
        register = ((drawn & _U(2047)) % _U(registers)).astype("i8")
        np.minimum.at(best, register.ravel(), arrival.ravel())
        won = arrival == best[register]
        winner[register[won]] = np.broadcast_to(elements[racing][:, None], won.shape)[won]
        clock[racing] = arrival[:, -1]
        turn += len(turns)
        racing = racing[clock[racing] < best.max()]
    return winner


def signature(text: str) -> tuple[list[int], int, int]:
    """(bucket of each band, two halves of the sketch); no buckets for a text without words."""
    elements, n = np.unique(word_sequences(word_hashes(text), WORDS), return_counts=True)
    if not len(elements):
        return [], 0, 0
    winner = probability_minhash(elements, 1 + np.log(n))
    buckets = scrambled((winner.reshape(BANDS, ROWS) * _BAND_PLACES).sum(axis=1))
    bits = np.zeros(128, "u1")
    bits[:_REGISTERS] = (winner >> _U(17)) & _U(1)
    return buckets.view("i8").tolist(), *np.packbits(bits).view("i8").tolist()


def _signatures(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [signature(t.as_py() or "") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.int64()),
                 pa.array([r[2] for r in rows], pa.int64())], ["doc_id", "node", "buckets", "a", "b"])

    return _named(documents).mapInArrow(run, "doc_id long, node long, buckets array<long>, a long, b long")


def _named(documents: DataFrame) -> DataFrame:
    """(doc_id, node, text): equal texts are one node, named by a 64-bit hash; null texts have none."""
    return documents.select(F.col("doc_id").cast("long"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("node"), "text")


def _differing(x: str, y: str) -> Column:
    a, b = f"{x}a", f"{x}b"
    return F.bit_count(F.col(a).bitwiseXOR(F.col(f"{y}a"))) + F.bit_count(F.col(b).bitwiseXOR(F.col(f"{y}b")))


def _word_sets(nodes: DataFrame, firsts: DataFrame, documents: DataFrame) -> DataFrame:
    """(node, words): the set of five-word sequences of each of the nodes, as 32-bit hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.unique((word_sequences(word_hashes(t.as_py()), WORDS) >> _U(32)).astype("u4")).view("i4") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashes, pa.list_(pa.int32()))], ["node", "words"])

    same_row = F.coalesce("doc_id", F.lit(-2**63)).alias("_id")
    wanted = nodes.distinct().join(firsts, "node").select("node", same_row)
    texts = _named(documents).select("node", same_row, "text").join(wanted, ["node", "_id"], "left_semi")
    return saved(texts.dropDuplicates(["node", "_id"]).select("node", "text").mapInArrow(sets, "node long, words array<int>"), "near-duplicates")


def _similar(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (x, y) of nodes whose sets are at least `SIMILAR`."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(both >= SIMILAR * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["x", "y"]).filter(pa.array(keep, pa.bool_()))

    of = lambda side: words.select(F.col("node").alias(side), F.col("words").alias(f"words_{side}"))
    return saved(pairs.join(of("x"), "x").join(of("y"), "y").select("x", "y", "words_x", "words_y").mapInArrow(compare, "x long, y long"),
                 "near-duplicates")


def _possible(nodes: DataFrame, words: DataFrame) -> DataFrame:
    """The pairs (x, y) of nodes with different roots that can still be similar; nodes: node, root, a, b.

    Each set is ordered from its rarest element to its most common one. The first element that two sets share
    bounds what they share in all by what follows it in either, so most texts that differ too much never meet.
    """
    elements = words.select("node", F.size("words").alias("n"), F.explode("words").alias("element"))
    shared = elements.join(elements.groupBy("element").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1"), "element")
    common_first = Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("element"))
    rare = shared.withColumn("rest", F.row_number().over(common_first)).filter(F.col("rest") >= SIMILAR * F.col("n") - 1e-6)
    rare = saved(rare.drop("texts").join(nodes, "node"), "near-duplicates")
    x, y = rare.alias("x"), rare.alias("y")
    enough = F.least("x.rest", "y.rest") * (1 + SIMILAR) >= SIMILAR * (F.col("x.n") + F.col("y.n")) - 1e-6
    return x.join(y, (F.col("x.element") == F.col("y.element")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.root") != F.col("y.root"))
                  & enough & (_differing("x.", "y.") <= _MOST_BITS)).select(F.col("x.node").alias("x"), F.col("y.node").alias("y")).distinct()


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, class_size, node) for every row; the class id is the smallest document id of the class."""
    signatures = saved(_signatures(documents), "near-duplicates")
    firsts = signatures.filter("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *[F.first(c).alias(c) for c in ("buckets", "a", "b")])
    in_bucket, of_node = Window.partitionBy("bucket"), Window.partitionBy("node")
    # The text that shares buckets with most others leads: it is the closest to all variants of one text.
    buckets = saved(
        firsts.select("node", "a", "b", F.explode("buckets").alias("bucket")).withColumn("n", F.count(F.lit(1)).over(in_bucket))
        .filter("n > 1").withColumn("shares", F.sum("n").over(of_node))
        .withColumn("lead", F.max(F.struct("shares", "node", "a", "b")).over(in_bucket)).drop("n", "shares"), "near-duplicates")
    tried = saved(buckets.filter((F.col("node") != F.col("lead.node")) & (_differing("", "lead.") <= _MOST_BITS)).select(
        F.least("lead.node", "node").alias("x"), F.greatest("lead.node", "node").alias("y")).distinct(), "near-duplicates")
    links = _similar(tried, _word_sets(tried.select(F.explode(F.array("x", "y")).alias("node")), firsts, documents))
    grouped = buckets.select("bucket", "node", "a", "b").join(connected_components(links), "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    mixed = grouped.groupBy("bucket").agg(F.min("root").alias("m"), F.max("root").alias("n")).filter("m < n").select("bucket")
    apart = saved(grouped.join(mixed, "bucket", "left_semi").select("node", "root", "a", "b").distinct(), "near-duplicates")
    words = _word_sets(apart.select("node"), firsts, documents)
    missed = saved(_possible(apart, words).join(tried, ["x", "y"], "left_anti"), "near-duplicates")
    if not missed.isEmpty():
        links = links.union(_similar(missed, words))
    rows = signatures.select("doc_id", "node").join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = rows.filter("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return rows.join(classes, "root", "left").select(
        "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"), "node")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).drop("node")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The document with the smallest id of each class of near duplicates, once if its row repeats.

    Documents without an id stay: no other row can stand for them by name.
    """
    marked = saved(group_near_duplicates(documents).filter("doc_id IS NOT NULL AND class_size > 1"), "near-duplicates")
    node = F.xxhash64("text")
    copies = marked.filter("doc_id <> class_id").select("doc_id", "node")
    repeated = marked.filter("doc_id = class_id").groupBy("doc_id", "node").count().filter("count > 1").select("doc_id", "node")
    plain = with_plain_names(documents, "doc_id", "text")
    named = plain.withColumn("node", node)
    kept = named.join(copies.union(repeated).distinct(), ["doc_id", "node"], "left_anti").select(*plain.columns)
    if not repeated.isEmpty():
        kept = kept.union(named.join(repeated, ["doc_id", "node"], "left_semi").dropDuplicates(["doc_id"]).select(*plain.columns))
    return kept.toDF(*documents.columns)
