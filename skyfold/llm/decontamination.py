"""Find benchmark items in training documents, copied or edited.

Every three-word sequence of an item that occurs in the corpus is a seed, so a copy with three unbroken words
anywhere shares a seed with its item. Documents are scanned for seeds with a bitmap of fixed size; the surroundings of each hit then join
the items by seed, and Smith-Waterman alignment over words scores each candidate that holds enough of the item's words. The score is the share of
the item that the best local alignment recovers, less its edits.

Words are letters and digits in lower case. Items of fewer than three words match nothing. Null and empty
texts match nothing. Repeated documents and items give repeated rows, and empty tables an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.hashing import LETTERS_AND_DIGITS, word_hashes, word_sequences
from skyfold.llm.storage import saved, with_plain_names
from skyfold.sources.tables import read_table

WORDS = 3
LEAST_SCORE = 0.5
_BITS = 24  # the bitmap takes 2 MB


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower(), LETTERS_AND_DIGITS)


def _seeds(words: np.ndarray) -> np.ndarray:
    return word_sequences(words, WORDS).view("i8") if len(words) >= WORDS else np.zeros(0, "i8")


def item_words(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, seeds): hashes of an item's words and of its sequences, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_words(t.as_py()) for t in batch.column(1)]
            arrays = [pa.array([f(w).tolist() for w in words], pa.list_(pa.int64())) for f in (lambda w: w.view("i8"), _seeds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["item_id", "words", "seeds"])

    return benchmark.select(F.col("item_id").cast("long"), "text").mapInArrow(run, "item_id long, words array<long>, seeds array<long>")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """Which values the lowest 24 bits of the seeds take: at most 262,144 numbers of 64 bits, however many seeds."""
    bit = F.col("seed").bitwiseAND(2**_BITS - 1)
    rows = seeds.select((bit / 64).cast("int").alias("at"), F.expr(f"shiftleft(1L, int((seed & {2**_BITS - 1}L) % 64))").alias("bit")).groupBy(
        "at").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(2**_BITS // 64, "i8")
    table[rows["at"].to_numpy("i8")] = rows["bits"].to_numpy("i8")
    return np.unpackbits(table.view("u1"), bitorder="little").view("?")


def find_seeds(documents: DataFrame, seeds: DataFrame) -> DataFrame:
    """(seed): the seeds that occur in the corpus, with a few other sequences; batches send one row for each."""
    known = documents.sparkSession.sparkContext.broadcast(_bitmap(seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = [s[known.value[s & (2**_BITS - 1)]] for s in (_seeds(_words(t.as_py())) for t in batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(met)) if met else np.zeros(0, "i8"))], ["seed"])

    return documents.select("text").mapInArrow(run, "seed long").distinct()


def known_seeds(items: DataFrame, documents: DataFrame) -> DataFrame:
    """(item_id, seed): every sequence of an item that occurs in the corpus."""
    each = items.select("item_id", F.explode("seeds").alias("seed")).distinct()
    return each.join(find_seeds(documents, each.select("seed").distinct()), "seed").select("item_id", "seed")


def _passages(documents: DataFrame, seeds: DataFrame, reach: int) -> DataFrame:
    """(doc_id, start, words, seed): the words around each group of hits, once for each seed in it."""
    known = documents.sparkSession.sparkContext.broadcast(_bitmap(seeds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = _words(text.as_py())
                seeds_here = _seeds(words)
                hits = np.flatnonzero(known.value[seeds_here & (2**_BITS - 1)])
                for group in np.split(hits, np.flatnonzero(np.diff(hits) > reach) + 1) if len(hits) else ():
                    # Very long stretches of hits are cut, with an overlap of twice the longest item.
                    for begin in range(group[0], group[-1] + 1, 8 * reach):
                        part = group[(group >= begin) & (group < begin + 8 * reach)]
                        if len(part):
                            start = max(0, int(part[0]) - reach)
                            rows.append((doc_id, start, words[start:part[-1] + WORDS + reach].view("i8").tolist(), np.unique(seeds_here[part]).tolist()))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["doc_id", "start", "passage", "seeds"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, passage array<long>, seeds array<long>")


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """(score of the best local alignment over that of an unedited copy, where it ends in the passage).

    Equal words score 2, differing, missing and added ones -1.
    """
    place = np.arange(len(passage) + 1)
    row, best, end = np.zeros(len(passage) + 1, "i8"), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, 2, -1))
        row = np.maximum.accumulate(new + place) - place  # added words
        if (top := int(row.max())) > best:
            best, end = top, int(row.argmax())
    return best / (2 * len(item)), end


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """(doc_id, item_id, score, last_word): every document and item that align by `least_score` or more."""
    items = saved(item_words(benchmark), "decontamination")
    longest = items.agg(F.max(F.size("words"))).first()[0] or 1
    seeds = saved(known_seeds(items, documents), "decontamination")
    passages = saved(_passages(documents, seeds, longest), "decontamination")
    candidates = passages.select("doc_id", "start", F.explode("seeds").alias("seed")).join(seeds, "seed").select("doc_id", "start", "item_id").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(np.asarray(i.values), np.asarray(p.values)) for i, p in zip(batch.column(3), batch.column(4))]
            # The score is at most the share of the item's words that occur in the passage.
            found = [align(i, p) if np.isin(i, p).sum() >= least_score * len(i) else (0.0, 0) for i, p in pairs]
            ends = [s + e for s, (_, e) in zip(batch.column(2).to_pylist(), found)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([f[0] for f in found], pa.float64()), pa.array(ends, pa.int64())],
                                             ["doc_id", "item_id", "score", "last_word"])

    scored = candidates.join(passages.drop("seeds"), ["doc_id", "start"]).join(items.select("item_id", "words"), "item_id").select(
        "doc_id", "item_id", "start", "words", "passage").mapInArrow(run, "doc_id long, item_id long, score double, last_word long")
    best = scored.filter(F.col("score") >= least_score).groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "last_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.*")


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the score of the copy."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; each row is judged by its own text, whatever its id."""
    key = F.xxhash64("text")
    found = find_benchmark_items(documents.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_found")).distinct()
    plain = with_plain_names(documents, "text")
    return plain.join(found, key == F.col("_found"), "left_anti").toDF(*documents.columns)
