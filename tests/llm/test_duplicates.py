"""Near-duplicate documents, repeated lines and repeated strings, against brute force on made-up texts."""

import hashlib
import random

import numpy as np
import pytest
from skyfold.llm.graph import connected_components
from skyfold.llm.near_duplicates import group_near_duplicates, keep_one_of_each, probability_minhash
from skyfold.llm.repeated_strings import later_copies, merge_shards, remove_repeated_strings, shard_order


def prose(rng, words):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(words))


def roots(nodes, pairs):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(rng.randrange(300, 400),) * 2 for _ in range(5)]
    pairs += [(rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)] + [(None, 3)]
    real = [(a, b) for a, b in pairs if a is not None and a != b]
    want = roots({x for p in real for x in p}, real)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}


def test_registers_agree_by_probability_jaccard():
    rng = np.random.default_rng(1)
    elements = rng.integers(1, 2**63, 300, dtype="u8")
    a, b = probability_minhash(elements[:250], np.ones(250), 2000), probability_minhash(elements[50:], np.ones(250), 2000)
    assert abs((a == b).mean() - 200 / 300) < 0.03
    heavy = np.ones(300)
    heavy[:50] = 4
    c, d = probability_minhash(elements, heavy, 2000), probability_minhash(elements[50:], np.ones(250), 2000)
    assert abs((c == d).mean() - 250 / 450) < 0.03


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = []
    for _ in range(40):
        words = prose(rng, rng.choice([3, 30, 120, 400])).split()
        for _ in range(rng.choice([1, 1, 4, 12])):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    texts += ["", "", None, None, " \n", "w " * 50_000]
    sets = [None if t is None or not t.split() else {tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in texts]
    alike = lambda a, b: texts[a] is not None and (texts[a] == texts[b] or (
        sets[a] is not None and sets[b] is not None and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])))
    want = roots(range(len(texts)), [(a, b) for a in range(len(texts)) for b in range(a) if alike(a, b)])
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    assert {r.doc_id: r.class_id for r in group_near_duplicates(df).collect()} == want
    more = df.union(df.filter("doc_id = 0")).union(spark.createDataFrame([(None, "no id", 1)], df.schema))
    kept = keep_one_of_each(more)
    assert kept.columns == df.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == sorted({-1, *want.values()})
    assert group_near_duplicates(df.limit(0)).count() == 0


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def edited(rng, line):
    at = rng.randrange(len(line) + 1)
    return rng.choice([line[:at] + "é" + line[at:], line[:at] + line[at + 1:], line[:at] + "é" + line[at + 1:]])


def variants(rng, words, changes):
    """Made-up copies of one line, each with other words changed."""
    text = prose(rng, words).split()
    for i, n in enumerate(changes):
        at = set(rng.sample(range(words), n))
        yield " ".join(f"changed{i}x{j}" if j in at else word for j, word in enumerate(text))


def plain_removal(texts, length=100):
    seen, result = set(), {}
    for doc_id in sorted(texts):
        text = (texts[doc_id] or "").encode()
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(text[i:i + length])
        kept = bytes(b for b, g in zip(text, gone) if not g)
        result[doc_id] = (len(text), sum(gone), sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1])), hashlib.sha256(kept).hexdigest())
    return result


def test_merged_shards_find_later_copies(monkeypatch):
    monkeypatch.setattr("skyfold.llm.repeated_strings._SHARD", 40)
    rng = random.Random(6)
    strings = ["".join(rng.choices("ab", k=rng.randint(8, 30))).encode() for _ in range(40)]
    got = {(s, i) for s, a, b in later_copies(strings, np.arange(40), np.zeros(40, "i8"), 6) for i in range(a, b + 1)}
    seen, want = set(), set()
    for s, text in enumerate(strings):
        for i in range(len(text) - 5):
            want |= {(s, i)} if text[i:i + 6] in seen else set()
            seen.add(text[i:i + 6])
    assert got == want


def test_settled_suffixes_leave_the_merge():
    rng = random.Random(8)
    common = bytes(rng.choices(range(97, 123), k=110))
    shards = [[bytes(rng.choices(range(97, 123), k=150)) + common] for _ in range(2)]
    orders, before, previous = zip(*[shard_order(s, 100, 4) for s in shards])
    suffix, run = merge_shards(before, previous, 100, 4)
    places = np.concatenate([orders[0], orders[1] + 1000])[suffix]
    assert sorted(places.tolist()) == [*range(150, 161), *range(1150, 1161)]
    assert sorted(np.unique(run, return_counts=True)[1].tolist()) == [2] * 11


@pytest.mark.parametrize("depth", [5, 8, 12])
def test_later_copies_of_any_length(monkeypatch, depth):
    monkeypatch.setattr("skyfold.llm.repeated_strings._SHARD", 60)
    rng = random.Random(depth)
    strings = ["".join(rng.choices("aé", k=rng.randint(0, 40))).encode() for _ in range(50)]
    got = {(s, i) for s, a, b in later_copies(strings, np.arange(50), np.zeros(50, "i8"), depth) for i in range(a, b + 1)}
    seen, want = set(), set()
    for s, text in enumerate(strings):
        for i in range(len(text) - depth + 1):
            want |= {(s, i)} if text[i:i + depth] in seen else set()
            seen.add(text[i:i + depth])
    assert got == want


def test_repeated_strings_equal_brute_force(spark):
    rng = random.Random(7)
    pool = [prose(rng, rng.choice([15, 25, 60])) for _ in range(12)] + ["é" * 90, "ab" * 200, "x" * 700]
    texts = {i * 3: rng.choice(["", " ", "é"]).join(rng.choices(pool, k=rng.randrange(6)) + [prose(rng, rng.randrange(30))]) for i in range(120)}
    texts |= {1: None, 2: "", 4: texts[30], 5: "z" * 99, 7: "z" * 100, 8: "z" * 101, 400: "long text " * 9000}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, start int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_strings(df).collect()}
    assert got == plain_removal(texts)
    assert remove_repeated_strings(df.limit(0)).count() == 0


def test_texts_that_share_an_id_are_separate_documents(spark):
    rng = random.Random(9)
    one, two, three = (prose(rng, 40) for _ in range(3))
    rows = [(1, one), (1, two), (None, three), (None, two + three), (2, one), (3, None), (3, None)]
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed) for r in
                 remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    size = lambda *texts: sum(len(t) for t in texts)
    # The texts without an id come first, in the order of their hashes: either the short or the long one holds the first copy.
    removed = {(i, n): gone for i, n, gone in got if i == -1}
    assert sum(removed.values()) == size(three)
    assert [g for g in got if g[0] != -1] == sorted([(1, size(one), 0), (1, size(two), size(two)), (2, size(one), size(one)), (3, 0, 0), (3, 0, 0)])
