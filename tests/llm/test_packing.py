"""Packing into training sequences, against whole-text encoding and the least possible number of sequences."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyfold.llm.packing import WordIds, pack_documents, plan_sequences, word_ids

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(FILE), reason="TOKENIZER_DIR holds no vocabulary")
# Made-up texts with odd spacing, marks and scripts.
TEXTS = ["", None, " ", "  ", "a", "Two  spaces,  three   four.", "line\nline \n\n end.\n", "tab\there\r\n\x1cfs",
         "it's don't.,, x. ,y .z", "été\xa0naïve 中文 текст", "\0null \0x", "ends in space ", "<|endoftext|> is text", "a <|endoftext|> b",
         "x<|endoftext|>.y  <|endoftext|>  z,<|endoftext|>\n", "one two " * 3000]


def whole(text):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(FILE)
    return t.encode(text, add_special_tokens=False).ids


def test_words_encode_like_whole_texts():
    texts = [t or "" for t in TEXTS]
    assert [np.frombuffer(x, "<u4").tolist() for x in WordIds(FILE).encode(texts)] == [whole(t) for t in texts]


def test_later_tasks_know_the_words_of_earlier_ones(spark):
    def known(batches):
        for batch in batches:
            words = word_ids(FILE)
            before = len(words._known)
            words.encode(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([before])], ["n"])

    rows = spark.createDataFrame([("one two three",)], "text string").coalesce(1)
    counts = [rows.mapInArrow(known, "n long").collect()[0].n for _ in range(2 * spark.sparkContext.defaultParallelism)]
    assert max(counts) >= 3


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab'sZ.,!1 \n\t\x1c\0\xa0é "), max_size=30))
def test_any_spacing(text):
    assert np.frombuffer(WORDS.encode([text])[0], "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


if os.path.exists(FILE):
    from tokenizers import Tokenizer
    WORDS, TOKENIZER = WordIds(FILE), Tokenizer.from_file(FILE)


def test_sequences_are_gapless_and_whole(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(4, "a", "x")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, part string"), FILE).toPandas()
    for i, text in enumerate(TEXTS):
        ids = np.asarray(whole(text or "") + [2], "<u4")
        mine = got[got.doc_id == i].sort_values("piece")
        assert mine.length.sum() == len(ids) * (2 if i == 4 else 1)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for s, n, c in zip(mine.start, mine.length, mine.ids_crc32))
        assert i == 4 or (mine.length.iloc[1:] == 1024).all()
    used = got.sort_values(["sequence_id", "offset"])
    assert (used.offset == used.groupby("sequence_id").length.cumsum() - used.length).all()
    assert used.groupby("sequence_id").length.sum().max() <= 1024


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_plan_swaps_the_smallest_for_two_that_fit_better():
    counts = np.zeros(11, "i8")
    counts[[6, 3, 2]] = 1, 1, 2  # greedy: 6+3, 2+2; better: 6+2+2, 3
    plan = plan_sequences(counts, 10)
    assert sorted(r[0] for r in plan.tolist() if r[2] == 0) == [2, 6]


def test_plan_is_close_to_the_least(spark):
    counts = np.bincount(np.random.default_rng(1).integers(1, 1025, 200_000), minlength=1025)
    plan = plan_sequences(counts, 1024)
    assert len(plan) < 20_000
    n = max(s + (counts[l] - f + u - 1) // u for l, f, s, u, _ in plan.tolist() if f == max(plan[plan[:, 0] == l, 1]))
    assert n <= 1.002 * (counts * np.arange(1025)).sum() / 1024 + 1
