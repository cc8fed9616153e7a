"""Document fingerprints by locally consistent parsing.

Deterministic coin tossing cuts a text into phrases: each symbol is relabelled by the lowest bit in which it
differs from its left neighbour until few labels are left, and phrases begin at local minima. A phrase is
named by a hash of its symbols, the names form the next, shorter text, and so on. Where a phrase begins
depends on a few neighbouring symbols only, so equal passages get equal names inside, wherever they stand.
The fingerprint keeps the smallest name in each of 64 hashed bins, 16 bits of it.

Equal texts have equal fingerprints. Null texts count as empty; an empty text has no names, is alike to
other empty texts (1) and to nothing else (0).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.hashing import scrambled
from skyfold.sources.tables import read_table

LEVELS = 3
BINS = 64
_EMPTY = 0xFFFF
_U = np.uint64
# Odd multipliers for the places within a phrase; a phrase never has more symbols than that.
_PLACES = (np.random.default_rng(7).integers(1, 2**63, 64, dtype="u8") << _U(1)) | _U(1)


def _tossed(x: np.ndarray) -> np.ndarray:
    """Labels that differ from their left neighbours: twice the lowest differing bit's place, plus that bit."""
    differing = x[1:] ^ x[:-1]
    lowest = np.bitwise_count((differing & (~differing + _U(1))) - _U(1)).astype("u8")
    return np.concatenate(([x[0] & _U(1)], 2 * lowest + ((x[1:] >> lowest) & _U(1))))


def parse_level(symbols: np.ndarray) -> np.ndarray:
    """Names of the phrases of a sequence of 64-bit symbols."""
    first = np.flatnonzero(np.concatenate(([True], symbols[1:] != symbols[:-1])))
    runs = np.diff(first, append=len(symbols)).astype("u8")
    x = scrambled(symbols[first] + runs * _U(0x9E3779B97F4A7C15))  # a run of one symbol counts as one symbol
    if len(x) < 3:
        return scrambled((x * _PLACES[:len(x)]).sum(keepdims=True))
    labels = x
    for _ in range(4):
        labels = _tossed(labels)
    least = np.flatnonzero((labels[1:-1] < labels[:-2]) & (labels[1:-1] <= labels[2:])) + 1
    starts = np.concatenate(([0], least))
    place = np.arange(len(x)) - np.repeat(starts, np.diff(starts, append=len(x)))
    return scrambled(np.add.reduceat(x * _PLACES[place % len(_PLACES)], starts))


def fingerprint(text: str, levels: int = LEVELS) -> np.ndarray:
    """64 numbers of 16 bits; 0xFFFF marks an empty bin."""
    bins = np.full(BINS, _EMPTY, "u8")
    if text:
        names = np.frombuffer(text.encode("utf-8", "surrogatepass"), "u1").astype("u8")
        for _ in range(levels):
            names = parse_level(names)
        np.minimum.at(bins, (names % _U(BINS)).astype("i8"), (names >> _U(32)) % _U(_EMPTY))
    return bins.astype("u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the used bins in which two fingerprints agree."""
    used = (a != _EMPTY) | (b != _EMPTY)
    return float(((a == b) & used).sum() / used.sum()) if used.any() else 1.0


def _chunk_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most the key, by binary search."""
    if not bounds:
        return F.lit(0)
    table, n = F.lit(bounds), len(bounds)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(n.bit_length()))])
    move = lambda low, step: F.when((low + step <= n) & (F.get(table, low + step - 1) <= key), low + step).otherwise(low)
    return F.aggregate(steps, F.lit(0), move)


def with_following(documents: DataFrame, parts: int) -> DataFrame:
    """Documents in ascending id order over `parts` partitions; `extra` marks a copy of the row that follows the last one.

    Each partition holds a range of ids, cut at approximate quantiles, and is sorted by itself. The first id of
    each range goes to the range before it as well (that of the first to the last), so every document finds its
    successor in its own partition. Only the bounds pass through the driver.
    """
    ids = documents.select(F.col("doc_id").cast("long"), "text")
    cuts = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], F.lit(100 * parts))).first()[0] or []
    bounds = sorted(set(cuts)) if parts > 1 else []
    placed = ids.withColumn("chunk", _chunk_of(F.coalesce("doc_id", F.lit(-2**63)), bounds))
    firsts = {r["chunk"]: r["first"] for r in placed.groupBy("chunk").agg(
        F.min(F.coalesce("doc_id", F.lit(-2**63))).alias("first")).collect()}
    filled = sorted(firsts)
    before = {c: filled[i - 1] for i, c in enumerate(filled)}
    table = lambda values: F.lit([values.get(c, 0) for c in range(len(bounds) + 1)])
    is_first = F.coalesce("doc_id", F.lit(-2**63)) == F.get(table(firsts), F.col("chunk"))
    own = F.struct(F.col("chunk").cast("int").alias("chunk"), F.lit(False).alias("extra"))
    copy = F.struct(F.get(table(before), F.col("chunk")).cast("int").alias("chunk"), F.lit(True).alias("extra"))
    sent = placed.select("doc_id", "text", F.explode(F.when(is_first, F.array(own, copy)).otherwise(F.array(own))).alias("to"))
    return sent.select("doc_id", "text", "to.*").repartitionById(len(bounds) + 1, F.col("chunk")).sortWithinPartitions(
        "extra", "doc_id", "text").select("doc_id", "text", "extra")


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def fingerprint_documents(documents: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprints of every text and of an edited one, whose last quarter is the start of the next document."""
    parts = parts or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_of = lambda bins: bins.astype(">u2").tobytes().hex()

    def compare(last: tuple, text: str, bins: np.ndarray) -> tuple:
        doc_id, own, own_bins = last
        cut = len(own) // 4
        edited = own[:len(own) - cut] + text[:cut]
        edited_bins = fingerprint(edited)
        return (doc_id, len(own), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), text_of(own_bins),
                text_of(edited_bins), likeness(own_bins, edited_bins), likeness(own_bins, bins))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ended = None, False
        for batch in batches:
            rows = []
            for doc_id, text, extra in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                if ended:  # repeated rows of the following id
                    break
                text = text.as_py() or ""
                bins = fingerprint(text)
                if last is not None:
                    rows.append(compare(last, text, bins))
                last, ended = (doc_id, text, bins), extra
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), [c.split()[0] for c in _RESULT.split(", ")])

    return with_following(documents, parts).mapInArrow(run, _RESULT)


def run_document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, and how they hold out against an edit."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
