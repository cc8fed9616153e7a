"""The mix of sources against targets worked out by hand and by plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from skyfold.llm.mixing import cycled_weights, mixed_texts, plan_mix

SCHEMA = "doc_id long, text string, source string"


def targets(sizes: dict, weights: dict, most: int) -> dict:
    """Clamp and spread again until no target lies above its ceiling."""
    free, result, left = set(sizes), {}, sum(sizes.values())
    while free:
        share = {s: left * weights[s] / sum(weights[t] for t in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return result | share
        for s in over:
            result[s] = most * sizes[s]
            left -= result[s]
        free -= over
    return result


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts; one source holds half of them, a few are tiny, and one has no name."""
    rng = random.Random(3)
    sources = ["web"] * 300 + ["code", "Code", "éclair", None] * 40 + ["zebra"] * 3 + ["news"] * 100
    rows = [(i, " ".join(["word"] * rng.choice((1, 5, 40, 900))), s) for i, s in enumerate(sources)]
    return rows + [(9001, None, "web"), (9002, " \n\t", "code"), (9003, "", "blank"), rows[0], rows[0], (None, "a b\tc\r\nd", "news")]


def test_targets_are_met_within_the_passes(spark, documents):
    plan = plan_mix(spark.createDataFrame(documents, SCHEMA).repartition(7)).collect()
    assert len(plan) == len(documents)
    sizes, taken, got = defaultdict(int), defaultdict(int), {}
    for doc_id, text, source in documents:
        sizes[source] += len((text or "").split())
    for r in plan:
        taken[r.source] += r.taken
        got[r.source] = r.target
        assert r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r.size
    ordered = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None]
    expected = targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(ordered)}, 3)
    assert got == pytest.approx(expected)
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - expected[s]) <= 0.5 + 1e-6 for s in sizes)
    assert {s for s in sizes if expected[s] == 3 * sizes[s]} > {"blank"}  # some real source is clamped


def test_reruns_agree_and_seeds_differ(spark, documents):
    table = spark.createDataFrame(documents, SCHEMA)
    once, again = (sorted(map(str, plan_mix(table.repartition(n)).collect())) for n in (2, 9))
    assert once == again
    assert once != sorted(map(str, plan_mix(table, seed=1).collect()))


def test_given_weights_total_and_texts(spark):
    rows = [(1, "a b c d", "x"), (2, "e f", "y"), (3, "g  h i", "z")]
    table = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("x", 1), ("y", 1)], "source string, weight int")
    options = {"weights": weights, "total": 10, "most_passes": 2}
    plan = {r.doc_id: (r.target, r.taken) for r in plan_mix(table, **options).collect()}
    assert plan == {1: (6.0, 6), 2: (4.0, 4), 3: (0.0, 0)}
    texts = sorted((r.doc_id, r.copy, r.text) for r in mixed_texts(table, **options).collect())
    assert texts == [(1, 0, "a b c d"), (1, 1, "a b"), (2, 0, "e f"), (2, 1, "e f")]
    everything = plan_mix(table, weights=weights, total=10**6).collect()
    assert {r.doc_id: r.taken for r in everything} == {1: 12, 2: 6, 3: 0}


def test_tables_without_words(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert plan_mix(nothing).collect() == []
    blank = spark.createDataFrame([(1, None, "x"), (2, " ", None)], SCHEMA)
    assert sorted((r.doc_id, r.size, r.target, r.taken) for r in plan_mix(blank).collect()) == [(1, 0, 0.0, 0), (2, 0, 0.0, 0)]
    assert cycled_weights(nothing).count() == 0
