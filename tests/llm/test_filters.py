"""Languages, url rules, benchmark items and the whole pipeline, on made-up rows."""

import random

import numpy as np
import pytest

from skyfold.llm.decontamination import align, drop_contaminated, find_benchmark_items
from skyfold.llm.language import LanguageModel, identify_language, keep_known_languages
from skyfold.llm.url_filter import filter_urls

SYLLABLES = {"aa": ["the", "ing", "th", "er"], "bb": ["der", "ung", "sch", "ein"], "cc": ["que", "eau", "ment", "oi"]}


def prose(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_languages_and_mixtures(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang, rng.randint(20, 90)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = LanguageModel(df)
    assert all(model.mixture(prose(rng, lang, 12))[0] == lang for lang in SYLLABLES for _ in range(40))
    lang, share, found = model.mixture(prose(rng, "aa", 60) + " " + prose(rng, "bb", 30))
    assert lang == "aa" and set(found) == {"aa", "bb"} and 0.5 < share < 0.8
    odd = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "12 - 3!", "aa"), (4, "the " * 60_000, None), (None, "the thing", None)], df.schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(odd, model).collect()}
    assert got == {1: ("und", 0), 2: ("und", 0), 3: ("und", 0), 4: ("aa", 1), None: ("aa", 1)}
    kept = keep_known_languages(df.union(odd))
    assert kept.columns == df.columns and kept.count() == 122 and kept.filter("lang IS NULL").count() == 0
    assert identify_language(odd, LanguageModel(df.limit(0))).filter("lang_pred <> 'und'").count() == 0


def test_unlabelled_texts_stay(spark):
    rows = [(1, "plain words", None), (2, "żółć 1", None), (3, "12 - 3!", None), (4, "", None), (5, None, None), (5, None, "aa")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, keep_known_languages(df).collect())) == rows[:2]


def test_rows_are_cleaned_by_their_text_whatever_their_id(spark):
    item = "seven brown foxes counted every lantern beside the old harbour wall"
    docs = spark.createDataFrame([(None, f"so {item} again", 1), (4, "a clean text", 2), (4, f"{item} here", 3), (None, None, 4)],
                                 "doc_id long, text string, _found int")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r["_found"] for r in drop_contaminated(docs, benchmark).collect()) == [2, 4]


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="%s">'
    rows = [
        (1, "http://A.Example.NET/en/x?q#f", None), (2, "https://b.net/", ""), (3, "http://example.com/de/1", ""), (4, None, ""), (5, "no scheme", ""),
        (6, "http://mirror.org/p", link % "http://shop.net/p"), (7, "http://www.mirror.org/p/", ""),
        (8, "http://x.org/en/a", link % "//spam.net/a"), (9, "http://y.org/fr/a", '<META http-equiv=refresh content="0; url=http://x.org/en/a">'),
        (10, "http://b.net", ""), (11, "http://plain.org/q", link % "/r"), (11, "http://plain.org/q", link % "/r"),
    ]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = filter_urls(df).collect()
    assert len(got) == len(rows)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert found[1] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert found[2] == ("b.net", "/", "net/", "block") and found[10] == ("b.net", "", None, "allow") or found[10][3] == "block"
    assert found[3][2:] == ("example.com/de/", "block")
    assert found[4] == found[5] == ("", "", None, "allow")
    assert found[6][2:] == found[7][2:] == (None, "block")  # aliases of a blocked address
    assert found[8][2:] == (None, "allow")  # an alias is allowed by a rule, which outweighs the block
    assert found[11][2:] == (None, "allow")
    assert filter_urls(df.limit(0)).count() == 0


def test_alignment_scores():
    item = np.arange(10)
    assert align(item, np.concatenate(([77, 78], item, [79]))) == (1.0, 12)
    assert align(item, np.delete(item, 4))[0] == (18 - 1) / 20
    assert align(item, np.arange(50, 90))[0] == 0


def test_benchmark_copies_are_found(spark):
    rng = random.Random(5)
    words = lambda n: ["".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8))) for _ in range(n)]
    items = [words(rng.randint(16, 50)) for _ in range(20)]
    docs, want = [], set()
    for i in range(120):
        text = words(rng.randint(5, 200))
        if i % 3 == 0:
            item = rng.randrange(20)
            copy = list(items[item])
            for at in range(7, len(copy), 9):
                copy[at] = "changed"
            text[3:3] = copy if i % 2 else [w.upper() + "," for w in items[item]]
            want.add((i, item))
        docs.append((i, " ".join(text), 1))
    docs += [(200, None, 1), (201, "", 1), (202, "word " * 100_000, 1), (None, "a b c", 1)]
    df = spark.createDataFrame(docs, "doc_id long, text string, seed int")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, "a b")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(df, benchmark).collect()} == want
    assert drop_contaminated(df, benchmark).count() == len(docs) - len(want)
    assert drop_contaminated(df, benchmark.limit(0)).count() == len(docs)
    assert find_benchmark_items(df.limit(0), benchmark).count() == 0


def test_copies_with_every_fourth_or_fifth_word_changed_are_found(spark):
    rng = random.Random(6)
    items = [["".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(n)] for n in (16, 17, 25, 40)]
    docs = [(10 * i + step, " ".join("changed" if at % step == step - 1 else w for at, w in enumerate(item)))
            for i, item in enumerate(items) for step in (4, 5)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_items(df, benchmark).collect()} == {(d, d // 10) for d, _ in docs}


def test_pipeline(spark, sf0001):
    pytest.importorskip("tokenizers")
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, sf0001).toPandas()
    n = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert 0.5 * n < packed.doc_id.nunique() < n
    assert packed.groupby("sequence_id").length.sum().max() <= 1024
