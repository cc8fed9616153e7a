"""Runs of repeated words against a search of every period."""

from __future__ import annotations

import hashlib
import random

import pytest

from skyfold.llm.periodic_runs import lyndon_lengths, mark_periodic_runs, runs_of_text, summarize_runs


def every_run(words, least_length):
    n, found = len(words), []
    for period in range(1, n // 2 + 1):
        start = 0
        while start < n - period:
            end = start
            while end < n - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if length >= max(least_length, 2 * period) and not shorter:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def word_lists():
    """Made-up word lists over few words, half of them with a periodic end."""
    rng = random.Random(5)
    lists = [[], [0], [0] * 30, [0, 1] * 20, list(range(30)), [0, 1, 1, 0] * 8 + [0, 1]]
    for _ in range(600):
        words = [rng.randrange(rng.choice((1, 2, 3, 6))) for _ in range(rng.randrange(45))]
        if words and rng.random() < 0.5:
            at = rng.randrange(len(words))
            period = rng.randrange(1, 2 + (len(words) - at) // 3)
            words = [words[at + (i - at) % period] if i >= at else w for i, w in enumerate(words)]
        lists.append(words)
    return lists


def test_longest_lyndon_words(word_lists):
    for words in word_lists:
        smaller = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) for i in range(len(words))]
        assert lyndon_lengths(words) == [j - i for i, j in enumerate(smaller)]


@pytest.mark.parametrize("least_length", [2, 7, 12])
def test_runs_agree_with_every_period_tried(word_lists, least_length):
    for words in word_lists:
        assert runs_of_text([b"w%d" % w for w in words], least_length) == every_run(words, least_length)


def test_odd_texts(spark):
    long = "start " + "ab cd " * 40_000
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "one two"), (5, "é ü " * 6 + "end"), (5, "é ü " * 6 + "end"), (None, "x " * 12), (7, long),
            (8, "a b " * 12)]
    found = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs]
             for r in mark_periodic_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {(1, None): [], (2, ""): [], (3, ""): [], (4, "one two"): [], (5, "é ü end"): [(0, 12, 2)], (None, "x"): [(0, 12, 1)],
                     (7, "start ab cd"): [(1, 80_000, 2)], (8, "a b"): [(0, 12, 1)]}


def test_summary_names_the_longest_run(spark):
    text = "a " * 12 + "b c " * 6 + "d"
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    one, two = sorted(summarize_runs(rows).collect())
    assert tuple(one) == (1, 2, 0, 12, 1, 12000, digest("0,12,1\n12,12,2\n"), digest("a b c d"))
    assert tuple(two) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert summarize_runs(rows.limit(0)).count() == 0
