"""Fingerprints: shared passages share names, and every document is compared with the one that follows it."""

import hashlib
import random

import numpy as np

from skyfold.llm.fingerprints import fingerprint, fingerprint_documents, likeness, parse_level


def prose(rng, words):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(words))


def test_equal_passages_share_interior_names():
    rng = random.Random(1)
    passage = prose(rng, 80)
    names = []
    for text in (prose(rng, 9) + passage + prose(rng, 12), prose(rng, 30) + passage):
        level = np.frombuffer(text.encode(), "u1").astype("u8")
        for _ in range(2):
            level = parse_level(level)
        names.append(set(level.tolist()))
    assert len(names[0] & names[1]) > 0.7 * len(passage) * len(names[0]) / (len(passage) + 130)


def test_likeness_follows_the_share_of_equal_text():
    rng = random.Random(2)
    text, other = prose(rng, 600), prose(rng, 600)
    mixed = text[:len(text) * 3 // 4] + other[:len(text) // 4]
    assert likeness(fingerprint(text), fingerprint(text)) == 1
    assert 0.35 < likeness(fingerprint(text), fingerprint(mixed)) < 0.85
    assert likeness(fingerprint(text), fingerprint(other)) < 0.1
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(""), fingerprint("a")) == 0


def test_runs_and_short_texts():
    for text in ("a", "ab", "aaaa", "a" * 100_000, "ab" * 50_000, "é", "퟿𝄞"):
        assert len(fingerprint(text)) == 64


def test_every_document_meets_its_successor(spark):
    rng = random.Random(4)
    ids = sorted(rng.sample(range(10_000), 60)) + [10**15]
    texts = {i: rng.choice([prose(rng, rng.randint(0, 40)), "é" * rng.randint(0, 9), "", None]) for i in ids}
    rows = [(i, t, 5) for i, t in texts.items()]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "doc_id long, text string, chunk int")
    for parts in (1, 3, 16, 200):
        got = {r.doc_id: r for r in fingerprint_documents(df, parts).collect()}
        assert sorted(got) == ids
        for i, after in zip(ids, ids[1:] + ids[:1]):
            own, following = texts[i] or "", texts[after] or ""
            k = len(own) // 4
            edited = own[:len(own) - k] + following[:k]
            assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
            assert got[i].near_next == likeness(fingerprint(own), fingerprint(following))
            assert got[i].n_chars == len(own)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "x"), (2, None)], "doc_id long, text string")
    got = fingerprint_documents(df, 3).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 1), (1, 3), (1, 3), (2, 0)]
    assert fingerprint_documents(df.limit(0), 3).count() == 0
    assert fingerprint_documents(df.filter("doc_id = 2"), 3).collect()[0].near_next == 1
