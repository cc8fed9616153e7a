"""Pack tokenized documents into training sequences of a fixed length (best-two-fit).

Fitting depends only on how many pieces there are of each length, so the plan is made from a
histogram of at most `max_tokens` counts, whatever the corpus size. Each step fills one sequence
greedily, then swaps its smallest piece for two unpacked ones that fit the widened gap more tightly;
the pattern found repeats until one of its lengths runs out. Pieces find their place in the plan by
their rank among pieces of the same length; the ranks come from counters kept per input partition and
one small table of offsets, so a length that a third of all documents share is never gathered anywhere.

Null and empty texts hold the end mark alone. Repeated rows are packed as often as they occur. An
empty table gives no rows. Other columns of the input are ignored.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.storage import saved
from skyfold.sources.tables import read_table

# Unicode white space. A byte-level BPE never merges across the start of a run of it, nor from a letter
# to the full stops and commas behind it, so texts are encoded word by word.
_SPACE = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f"[{_SPACE}][{_SPACE}]")
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_CACHED_WORDS, _TEXTS_AT_ONCE = 600_000, 200

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordIds:
    """Token ids of texts as little-endian 32-bit numbers; ids of words seen before are remembered."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._n_bytes = np.zeros(max(vocabulary.values()) + 1, "i8")
        for token, i in vocabulary.items():  # a byte-level vocabulary writes each byte as one character
            self._n_bytes[i] = len(token)
        self._known: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        """The text cut before white space. A word that one space precedes goes without it, others after a null."""
        if "\0" in text or _RUN.search(text):
            return ["\0" + w for w in _WORD.findall(text)]
        first, *rest = text.replace("\n", " \0\n").split(" ")
        return ["\0" + first, *rest] if first else rest

    def _learn(self, words: set[str]) -> None:
        ends = {w: len(s) for w in words if (s := w.rstrip(".,")) != w and s[-1:].isalpha()}
        parts = {w[:n] for w, n in ends.items()}.union(words.difference(ends))
        tails = {w[n:] for w, n in ends.items()}
        spaced = [w for w in parts if w[:1] != "\0"]
        parts = spaced + [w for w in parts if w[:1] == "\0"]
        texts = [" " + w for w in spaced] + [w[1:] for w in parts[len(spaced):]] + list(tails)
        # Words behind a space never merge, so they are encoded as one text, which is faster than one by one.
        joined = ["".join(texts[:len(spaced)]), *texts[len(spaced):]]
        ids = np.asarray(self._tokenizer.encode_batch_fast([joined], is_pretokenized=True, add_special_tokens=False)[0].ids, "<u4")
        cuts = np.cumsum([len(t.encode()) for t in texts])
        cuts = (4 * np.searchsorted(np.cumsum(self._n_bytes[ids]), cuts, "right")).tolist()
        ids = ids.tobytes()
        pieces = [ids[a:b] for a, b in zip([0, *cuts], cuts)]
        behind = dict(zip(tails, pieces[len(parts):]))
        self._known.update(zip(parts, pieces))
        self._known.update({w: self._known[w[:n]] + behind[w[n:]] for w, n in ends.items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        """The same ids as encoding each whole text at once."""
        split = [self._words(t) for t in texts]
        new = set(chain.from_iterable(split))
        if len(self._known) + len(new) > _CACHED_WORDS:
            self._known.clear()
        if new := new.difference(self._known):
            self._learn(new)
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The vocabulary of a file; a Python worker keeps it, with the words seen so far, for its next tasks."""
    return WordIds(path)


def cut_pieces(n_ids: int, max_tokens: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, after a shorter first one if there is a rest."""
    rest = n_ids % max_tokens
    starts = ([0] if rest else []) + list(range(rest, n_ids, max_tokens))
    return [(s, (rest if i == 0 and rest else max_tokens)) for i, s in enumerate(starts)]


def encoded(words: WordIds, texts: pa.Array) -> Iterator[bytes]:
    for i in range(0, len(texts), _TEXTS_AT_ONCE):
        yield from words.encode([t or "" for t in texts.slice(i, _TEXTS_AT_ONCE).to_pylist()])


def tokenize_pieces(documents: DataFrame, tokenizer_file: str, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """One row per piece, with its checksum, input partition and rank among equal lengths there."""
    end = np.asarray([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = word_ids(tokenizer_file), np.zeros(max_tokens + 1, "i8").tolist()
        part = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded(words, batch.column(1))):
                ids += end
                for i, (start, length) in enumerate(cut_pieces(len(ids) // 4, max_tokens)):
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((doc_id, i, start, length, crc, part, seen[length]))
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _PIECES)


def _best_pair(left: np.ndarray, gap: int) -> tuple[int, int]:
    """The two lengths still available with the largest sum of at most `gap`; (0, 0) if none."""
    lengths = np.arange(len(left))
    below = np.maximum.accumulate(np.where(left > 0, lengths, 0))
    first = lengths[1:gap][left[1:gap] > 0]
    if not len(first):
        return 0, 0
    second = below[np.minimum(gap - first, first)]
    alone = (second == first) & (left[first] < 2)
    second = np.where(alone, below[np.maximum(second - 1, 0)], second)
    total = np.where(second > 0, first + second, 0)
    best = int(total.argmax())
    return (int(first[best]), int(second[best])) if total[best] else (0, 0)


def plan_sequences(counts: np.ndarray, max_tokens: int) -> np.ndarray:
    """Places for all pieces, given how many there are of each length (index 0 is unused).

    Rows (length, first rank, first sequence, uses per sequence, offset), sorted: the piece of that
    length with rank r >= first rank lies in sequence `first + (r - first rank) // uses`.
    """
    left, done = counts.astype("i8").copy(), np.zeros(max_tokens + 1, "i8")
    places, sequence = [], 0
    while left.any():
        inside: list[int] = []
        gap = max_tokens
        while gap and (fits := np.flatnonzero(left[:gap + 1])).size:
            inside.append(int(fits[-1]))
            left[inside[-1]] -= 1
            gap -= inside[-1]
        if gap and len(inside) > 1:
            smallest = inside[-1]
            a, b = _best_pair(left, gap + smallest)
            if a + b > smallest:
                left[[a, smallest]] += [-1, 1] if a != smallest else [0, 0]
                left[b] -= 1
                inside[-1:] = [a, b]
        lengths, uses = np.unique(inside, return_counts=True)
        left[lengths] += uses
        times = int((left[lengths] // uses).min())
        offset = 0
        for length, n in zip(lengths.tolist(), uses.tolist()):
            places.append((length, int(done[length]), sequence, n, offset))
            offset += n * length
            done[length] += times * n
        left[lengths] -= times * uses
        sequence += times
    return np.array(sorted(places), "i8").reshape(-1, 5)


def pack_documents(documents: DataFrame, tokenizer_file: str, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Every piece of every document with its sequence and its offset there; sequences have no gaps."""
    pieces = saved(tokenize_pieces(documents, tokenizer_file, max_tokens, end_id), "packing")
    sizes = pieces.groupBy("part", "length").count()
    counts = np.zeros(max_tokens + 1, "i8")
    for row in pieces.groupBy("length").count().collect():  # max_tokens rows at most
        counts[row["length"]] = row["count"]
    plan = plan_sequences(counts, max_tokens)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    keys = (plan[:, 0] << 48) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(i)) for i in (3, 5))
            _, first, sequence, uses, offset = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1].T
            turn = rank - first
            columns = [*batch.columns[:5], pa.array(sequence + turn // uses), pa.array(offset + turn % uses * length)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "sequence_id", "offset"])

    ranked = pieces.join(offsets, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("earlier")).alias("rank"))
    return ranked.mapInArrow(place, _PLACED)


def run_packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens, by the 50k byte-level vocabulary below $TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), path)
