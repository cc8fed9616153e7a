"""Secret scanning against plain regular expressions. All credentials here are made up for the test."""

import hashlib
import random
import re

from skyfold.llm.secrets import find_secrets, random_score, train_ratios

PATTERNS = {
    "assign": (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|passwd|[Ss]ecret|token|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PIECES = ["token", "=", " ", ": ", "'", '"', "API_KEY", "secret", "Password", "abc", "é", "AKIA", "ABCDEFGH01234567", "deadbeef" * 3,
          "deadbeef", "x", "hunter2hunter2", "\n", ".", "0123456789abcdef", "𝄞"]


def plain(text):
    found = sorted((m.start(), list(PATTERNS).index(k), f"{k}:{m.start()}:{m.end()}") for k, (p, ok) in PATTERNS.items()
                   for m in re.finditer(p, text) if ok(m))
    return ",".join(f[2] for f in found)


def test_bounds_equal_the_patterns(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(1500)] + [None, "", "word " * 40_000 + "token=abcdefgh"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(7, texts[7], 1), (None, None, 1)], "doc_id long, text string, kind int")
    got = find_secrets(df).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        if r.doc_id is not None:
            want = plain(texts[r.doc_id] or "")
            assert ",".join(s for s in r.spans.split(",") if not s.startswith("random")) == want
            assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
            assert r.n_assign + r.n_access + r.n_hex == len([s for s in want.split(",") if s])
    assert find_secrets(df.limit(0)).count() == 0


def test_models_tell_random_strings_from_identifiers(spark):
    rng = random.Random(3)
    syllables = ["con", "ver", "ta", "ble", "re", "quest", "han", "dler", "ma", "na", "ger", "fac", "to", "ry", "_"]
    word = lambda: "".join(rng.choices(syllables, k=7))
    key = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24))
    samples = [(key(), True) for _ in range(800)] + [(word(), False) for _ in range(800)]
    ratios = train_ratios(spark.createDataFrame(samples, "value string, random boolean"))
    held_out = spark.createDataFrame([(key(), True) for _ in range(200)] + [(word(), False) for _ in range(200)], "value string, random boolean")
    got = held_out.select("random", (random_score(held_out["value"], ratios) > 12).alias("found")).collect()
    assert sum(r.random == r.found for r in got) >= 396


def test_random_strings_without_a_keyword_are_added(spark):
    rng = random.Random(9)
    key = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=30))
    texts = [f"token = {key()} beside internationalization and counterrevolutionary words" for _ in range(300)]
    texts.append("found " + (loose := key()) + " here")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_secrets(df).collect()}
    assert got[300].spans == f"random:6:{6 + len(loose)}" and got[300].n_random == 1
    assert all(r.n_random == 0 for i, r in got.items() if i < 300)
