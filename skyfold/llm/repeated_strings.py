"""Remove every byte that a 100-byte string covers which also starts earlier in the corpus.

Windows of 100 bytes are dealt out by their anchor, the smallest hash among their 32-byte strings, so equal
windows always meet. Neighbouring windows with one anchor form a segment. Segments that repeat in whole are
settled by their digest. What is left, the distinct segments that share an anchor, goes through suffix order:
each shard of segments gets a Burrows-Wheeler transform, and the shards are merged by refining their
interleave. Each round sorts the suffixes by four more bytes, read in the shards' own orders, and marks where neighbours
still agree. Suffixes that agree with no other are settled and leave the merge, so after 100 bytes the repeated strings are left.

Texts are UTF-8; null texts count as empty. Matches never cross documents. Texts under 100 bytes stay whole.
Rows without an id come first. Different texts with one id, or without any, count as documents in the order of their
hashes; rows with equal ids and equal texts are judged alike. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.hashing import scrambled
from skyfold.llm.storage import saved
from skyfold.operators.joins import join_null_safe
from skyfold.operators.windows import positions
from skyfold.sources.tables import read_table

LENGTH = 100
_KEY = 32
_WIDTH = LENGTH - _KEY + 1
_LONGEST = 256  # windows of a segment
_SHARD = 1 << 18
_COLLECTION = 1 << 20
_STEP = 4  # bytes by which a round of merging refines the order
_U = np.uint64
_RANDOM = np.random.default_rng(31).integers(1, 2**63, 300, dtype="u8") << _U(1) | _U(1)


def segments(text: bytes) -> tuple[np.ndarray, ...]:
    """(anchor, digest, start, windows, inner) of each segment; inner: the anchor occurs twice in it."""
    if len(text) < LENGTH:
        return (np.zeros(0, "i8"),) * 4 + (np.zeros(0, "?"),)
    h = _RANDOM[np.frombuffer(text, "u1")]
    for i in range(5):
        h = h[:-(1 << i)] * _RANDOM[256 + i] + h[1 << i:]
    h = scrambled(h)
    least = h
    for i in range(6):
        least = np.minimum(least[:-(1 << i)], least[1 << i:])
    least = np.minimum(least[:len(least) - (_WIDTH - 64)], least[_WIDTH - 64:])
    start = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    windows = np.diff(start, append=len(least))
    if windows.max() > _LONGEST:
        start = np.concatenate([np.arange(a, a + n, _LONGEST) for a, n in zip(start.tolist(), windows.tolist())])
        windows = np.diff(start, append=len(least))
    anchor, last = least[start], start + windows - 1
    near = np.arange(_WIDTH)
    first_at = start + (h[start[:, None] + near] == anchor[:, None]).argmax(axis=1)
    last_at = last + _WIDTH - 1 - (h[last[:, None] + near[::-1]] == anchor[:, None]).argmax(axis=1)
    # Two sums over the 32-byte strings of a segment, one weighted by their place in it, tell segments apart.
    plain = np.concatenate(([_U(0)], np.cumsum(h)))
    placed = np.concatenate(([_U(0)], np.cumsum(h * np.arange(len(h), dtype="u8"))))
    end = last + _WIDTH
    total = plain[end] - plain[start]
    digest = scrambled(scrambled(placed[end] - placed[start] - start.astype("u8") * total) + total + windows.astype("u8"))
    return anchor.view("i8"), digest.view("i8"), start, windows, first_at != last_at


def shard_order(strings: list[bytes], depth: int, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of all suffixes by `depth` bytes at least; for each, the `step` bytes before it and where the suffix with them stands.

    The bytes are 0 where the string begins less than `step` bytes before.
    """
    text = np.frombuffer(b"\xff".join([*strings, b""]), "u1") + np.uint8(1)  # UTF-8 never holds 0xFF, so only ends become 0
    padded = np.concatenate((text, np.zeros(8, "u1")))
    key = np.zeros(len(text), "u8")
    for i in range(8):
        key = key << _U(8) | padded[i:i + len(text)]
    size = 8
    order = np.argsort(key, kind="stable")
    while size < depth:
        key = key[order]
        rank = np.empty(len(text), "i8")
        rank[order] = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
        key = rank * len(text)
        key[:-size] += rank[size:]
        order = np.argsort(key, kind="stable")
        size *= 2
    place = np.empty(len(text), "i4")
    place[order] = np.arange(len(text))
    before, inside = np.zeros(len(text), "u4"), np.ones(len(text), "?")
    for i in range(step, 0, -1):
        symbol = text[order - i]
        before = before << np.uint32(8) | symbol
        inside &= symbol > 0
    return order, np.where(inside, before, np.uint32(0)), place[order - step]


def merge_shards(before: list[np.ndarray], previous: list[np.ndarray], depth: int, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The shards' suffixes that agree with others in `depth` bytes, interleaved, and a number for each run of equal ones.

    Suffixes are numbered through all shards, in the shards' own orders. One that agrees with no other is settled, and so
    are those that begin before it: they leave the merge.
    """
    offsets = np.cumsum([0] + [len(b) for b in before[:-1]])
    before, previous = np.concatenate(before), np.concatenate([p + o for p, o in zip(previous, offsets)])
    suffix, run = np.arange(len(before)), np.zeros(len(before), "i4")
    for _ in range(0, depth, step):
        symbol = before[suffix]
        inside = np.flatnonzero(symbol)
        symbol = symbol[inside]
        # Two counting sorts, by the lower and by the upper half; equal symbols keep their order.
        order = np.argsort(symbol.astype("u2"), kind="stable")
        order = order[np.argsort((symbol >> np.uint32(16)).astype("u2")[order], kind="stable")]
        symbol, order = symbol[order], inside[order]
        suffix, run = previous[suffix[order]], run[order]
        first = np.ones(len(run) + 1, "?")
        first[1:-1] = (symbol[1:] != symbol[:-1]) | (run[1:] != run[:-1])
        shared = np.flatnonzero(~(first[:-1] & first[1:]))
        suffix, run = suffix[shared], np.cumsum(first[:-1], dtype="i4")[shared]
    return suffix, run


def later_copies(strings: list[bytes], doc_ids: np.ndarray, starts: np.ndarray, depth: int = LENGTH) -> list[tuple[int, int, int]]:
    """(string, from, to): offsets in each string at which a string of `depth` bytes starts that also starts earlier."""
    shards, size = [[0]], 0
    for i, string in enumerate(strings):
        if size > _SHARD:
            shards.append([i])
            size = 0
        size += len(string)
    firsts = [s[0] for s in shards] + [len(strings)]
    step = math.gcd(depth, _STEP)
    orders, before, previous = zip(*[shard_order(strings[a:b], depth, step) for a, b in zip(firsts, firsts[1:])])
    suffix, run = merge_shards(before, previous, depth, step)
    begins = np.concatenate(([0], np.cumsum([len(s) + 1 for s in strings])))
    place = np.concatenate([o + begins[a] for o, a in zip(orders, firsts)])[suffix]
    string = np.searchsorted(begins, place, "right") - 1
    offset = place - begins[string]
    by = np.lexsort((starts[string] + offset, doc_ids[string], run))
    same = np.concatenate(([False], run[by][1:] == run[by][:-1]))
    # Equal places are one string seen from two segments, not a copy.
    first = np.maximum.accumulate(np.where(same, 0, np.arange(len(by)))) if len(by) else by
    at, doc = (starts[string] + offset)[by], doc_ids[string][by]
    later = same & ((at != at[first]) | (doc != doc[first]))
    found = np.sort(place[by][later])
    cuts = np.flatnonzero(np.diff(found) > 1) + 1
    result = []
    for part in np.split(found, cuts) if len(found) else ():
        s = int(np.searchsorted(begins, part[0], "right") - 1)
        result.append((s, int(part[0] - begins[s]), int(part[-1] - begins[s])))
    return result


def _segments_of(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in range(0, batch.num_rows, 500):
                part = batch.slice(piece, 500)
                found = [segments(t.as_py() or b"") for t in part.column(1)]
                ids = np.repeat(np.asarray(part.column(0)), [len(f[0]) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids), *[pa.array(np.concatenate(c)) for c in zip(*found)]],
                                                 ["doc_id", "anchor", "digest", "start", "windows", "inner"])

    return documents.mapInArrow(run, "doc_id long, anchor long, digest long, start long, windows long, inner boolean")


def _compare(segments_with_bytes: DataFrame) -> DataFrame:
    """(doc_id, start, end) of bytes covered by later copies among distinct segments with one anchor."""
    def settle(rows: list[tuple]) -> pa.RecordBatch:
        ids, starts = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
        found = [(rows[s][1], rows[s][2] + a, rows[s][2] + b + LENGTH) for s, a, b in later_copies([r[3] for r in rows], ids, starts)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (list(zip(*found)) or [()] * 3)], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > _COLLECTION and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield settle(rows)

    return segments_with_bytes.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, start long, end long")


def find_repeated_spans(texts: DataFrame) -> DataFrame:
    """(doc_id, start, end): byte spans covered by strings that start earlier; they may overlap. texts: doc_id, bytes."""
    same_anchor, same_bytes = Window.partitionBy("anchor"), Window.partitionBy("anchor", "digest")
    every = _segments_of(texts).withColumns({
        "n": F.count(F.lit(1)).over(same_anchor), "mixed": F.min("digest").over(same_anchor) != F.max("digest").over(same_anchor)})
    shared = every.filter("n > 1 OR inner").withColumn("first", F.min(F.struct("doc_id", "start")).over(same_bytes))
    shared = saved(shared.withColumn("later", F.struct("doc_id", "start") != F.col("first")).drop("first", "n", "digest"), "repeated-strings")
    whole = shared.filter("later").select("doc_id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))
    open_ = shared.filter("NOT later AND (mixed OR inner)").groupBy("doc_id").agg(
        F.collect_set(F.struct("anchor", "start", "windows")).alias("parts"))
    cut = texts.join(open_, "doc_id").select("doc_id", "bytes", F.explode("parts").alias("p")).select(
        "p.anchor", "doc_id", "p.start", F.expr("substring(bytes, int(p.start + 1), int(p.windows + 99))").alias("bytes"))
    return saved(whole.union(_compare(cut)), "repeated-strings")


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeated_strings(documents: DataFrame) -> DataFrame:
    """Per document: its bytes, how many of them repeat earlier strings in how many runs, and a digest of the rest."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("bytes"))
    named = texts.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 OR doc_id IS NULL")
    if not named.isEmpty():
        # Ids alone don't tell these texts apart: number all texts by id, then by their hash.
        texts = texts.withColumn("_hash", F.xxhash64("bytes"))
        places = positions(texts.select("doc_id", "_hash").distinct().withColumn("_order", F.struct("doc_id", "_hash")), [], "_order", "_place")
        numbered = join_null_safe(texts, places.drop("_order"), ["doc_id", "_hash"])
        found = remove_repeated_strings(numbered.select(F.col("_place").alias("doc_id"), F.col("bytes").cast("string").alias("text")).distinct())
        rows = numbered.select(F.col("doc_id").alias("_id"), "_place")
        return rows.join(found, F.col("_place") == F.col("doc_id")).select(F.col("_id").alias("doc_id"), *found.columns[1:])
    spans = find_repeated_spans(texts).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(i) for i in range(3))):
                text, runs = text.as_py(), []
                for start, end in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                kept = b"".join(text[a:b] for a, b in zip([0, *[r[1] for r in runs]], [*[r[0] for r in runs], len(text)]))
                rows.append((doc_id.as_py(), len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, list(zip(*rows)) or [()] * 5, kinds)), [c.split()[0] for c in _RESULT.split(", ")])

    return texts.join(spans, "doc_id", "left").select("doc_id", "bytes", "spans").mapInArrow(run, _RESULT)


def run_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the bytes that repeat earlier strings of the corpus."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents"))
