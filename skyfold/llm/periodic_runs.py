"""Find stretches of text that repeat one group of words over and over.

A run is a stretch of words with a smallest period q, at least two periods long, that no neighbouring word extends.
Every run holds a Lyndon word of q words that is the longest one starting at its place, under one order of the words
or its reverse. So the longest Lyndon word from each place, under both orders, gives all periods to look at; how far
each reaches to both sides follows from common extensions.

The lengths of these Lyndon words come from the first phase of a grouping suffix sorter: suffixes start grouped by
their first word; from the highest group down, each suffix of a group extends the nearest lower one before it, which
moves to a group of its own just above its old one. When a group's turn comes, its common prefix is the Lyndon word.

A run repeats at least half its least length one period later. So only words inside such repeated sequences enter
the search, which leaves out most of ordinary prose.

Words stand between blanks and count as equal if all their bytes are. Each document is searched on its own, whole.
Null texts give no runs and no text. Repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfold.llm.hashing import word_sequences

LEAST_LENGTH = 12


def lyndon_lengths(words: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place."""
    n = len(words)
    letters = sorted(set(words))
    number = {letter: g for g, letter in enumerate(letters)}
    group = [number[w] for w in words]
    members: list[list[int]] = [[] for _ in letters]
    for i, g in enumerate(group):
        members[g].append(i)
    length = [1] * len(letters)
    lower = list(range(-1, len(letters) - 1))
    higher = list(range(1, len(letters) + 1))
    # Places whose group had no turn yet, linked from left to right; -1 stands before the first.
    left, right = list(range(-1, n)), [*range(1, n + 1), 0]
    result = [0] * n
    top = len(letters) - 1
    while top >= 0:
        own = length[top]
        extended: dict[int, int] = {}
        for i in sorted(m for m in members[top] if group[m] == top):
            result[i] = own
            before, after = left[i], right[i]
            right[before], left[after] = after, before
            if before >= 0:
                extended[before] = extended.get(before, 0) + 1
        # A place followed by more copies of the group's prefix ranks higher, so it moves first.
        moved: dict[tuple[int, int], int] = {}
        for i, times in sorted(extended.items(), key=lambda e: -e[1]):
            old = group[i]
            new = moved.get((times, old))
            if new is None:
                new = moved[times, old] = len(length)
                above = higher[old]
                length.append(length[old] + times * own)
                members.append([])
                lower.append(old)
                higher.append(above)
                lower[above] = higher[old] = new
            group[i] = new
            members[new].append(i)
        top = lower[top]
    return result


class _Extensions:
    """How far two places of a text agree, from names for all stretches of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray):
        self.names = [words]
        while 2 << len(self.names) <= 2 * len(words):
            last, half = self.names[-1], 1 << (len(self.names) - 1)
            pairs = last[:-half] * (len(words) + 1) + last[half:]
            self.names.append(np.unique(pairs, return_inverse=True)[1])

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from places a and b on, where a < b."""
        return self._reach(a, b, 1)

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree before places a and b, where a < b."""
        return self._reach(a, b, -1)

    def _reach(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        reached = np.zeros(len(a), "i8")
        for level in range(len(self.names) - 1, -1, -1):
            names, size = self.names[level], 1 << level
            x, y = (a + reached, b + reached) if way > 0 else (a - reached - size, b - reached - size)
            inside = (x >= 0) & (y < len(names))
            reached += size * (inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)]))
        return reached


def find_runs(words: np.ndarray, least_length: int = LEAST_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least `least_length` words; words are numbers from 0."""
    words = np.unique(words, return_inverse=True)[1]
    extensions, place, found = _Extensions(words), np.arange(len(words)), set()
    for order in (words, -words):
        period = np.array(lyndon_lengths(order.tolist()), "i8")
        back = extensions.back(place, place + period)
        length = back + period + extensions.ahead(place, place + period)
        good = length >= np.maximum(least_length, 2 * period)
        found.update(zip((place - back)[good].tolist(), length[good].tolist(), period[good].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretches(words: np.ndarray, n: int) -> list[tuple[int, int]]:
    """(start, end) of the longest stretches that sequences of `n` words cover which occur more than once."""
    if len(words) <= n:
        return []
    _, name, times = np.unique(word_sequences(words.astype("u8") + np.uint64(1), n), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[name] > 1)
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > n)
    return list(zip(starts[np.concatenate(([0], cuts + 1))].tolist(), (starts[np.concatenate((cuts, [-1]))] + n).tolist()))


def runs_of_text(words: list[bytes], least_length: int = LEAST_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among the words of one text."""
    numbers = defaultdict(count().__next__)
    numbered = np.fromiter(map(numbers.__getitem__, words), "i8", len(words))
    return [(start + first, length, period) for first, end in repeated_stretches(numbered, (least_length + 1) // 2)
            if end - first >= least_length for start, length, period in find_runs(numbered[first:end], least_length)]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by blanks, with only the first period of each run."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:start]
        at = max(at, end)
    return b" ".join(kept + words[at:])


def mark_periodic_runs(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """(doc_id, runs, collapsed): the runs of each text by start and period, and the text without their repeats."""
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in range(0, batch.num_rows, 200):
                ids, texts = batch.slice(piece, 200).columns
                runs, collapsed = [], []
                for text in texts:
                    words = (text.as_py() or b"").split()
                    runs.append(runs_of_text(words, least_length))
                    collapsed.append(collapse(words, runs[-1]) if text.is_valid else None)
                runs = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs, pa.list_(run_type)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "runs", "collapsed"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarize_runs(documents: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the text without repeats.

    Of runs of one length the first counts as longest, then the one with the shortest period.
    """
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length AS l, r.start AS start, r.period AS period)))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return mark_periodic_runs(documents, least_length).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.l")).alias("length"),
        F.col("longest.period").alias("period"), F.expr("(-1000 * longest.l) div longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
