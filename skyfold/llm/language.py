"""Language identification by multilingual mixture inference.

Every language gets a smoothed distribution over hashed three-byte sequences, counted over all labelled
texts. A document is then a mixture: expectation-maximisation estimates the share of each language from
the likelihoods of its sequences, and a second language is believed only if it raises the likelihood by
more than a penalty that grows with the logarithm of the text's length. The prediction is the language
with the largest share.

Null texts and texts without a letter are `und` with score 0, as is everything when nothing is labelled.
Equal shares go to the language first in alphabetical order. The label of the row itself is never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.storage import with_plain_names
from skyfold.sources.tables import read_table

UNKNOWN = "und"
_BUCKETS = 1 << 15
_ROUNDS, _ENOUGH = 30, 1e-3


def sequence_buckets(text: str) -> np.ndarray:
    """A hashed bucket for each three-byte sequence of the lower-cased text, with a blank at both ends."""
    b = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), "u1").astype("u4")
    return ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA77 + b[2:] * 0xC2B2AE3D) >> np.uint32(17)).astype("i8")


def count_sequences(labelled: DataFrame) -> DataFrame:
    """How often each bucket occurs in each language; every task sends one row per language and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts.setdefault(lang, np.zeros(_BUCKETS, "i8"))
                counts[lang] += np.bincount(sequence_buckets(text.as_py()), minlength=_BUCKETS)
        for lang, n in counts.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used])],
                                             ["lang", "bucket", "n"])

    known = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counted = known.mapInArrow(run, "lang string, bucket long, n long")
    return counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


class LanguageModel:
    """Log-likelihoods of buckets by language: `_BUCKETS` numbers for each language, however large the corpus."""

    def __init__(self, labelled: DataFrame):
        counts = count_sequences(labelled).toPandas()
        self.languages = sorted(counts["lang"].unique())
        n = np.full((len(self.languages), _BUCKETS), 0.5)
        for i, lang in enumerate(self.languages):
            own = counts[counts["lang"] == lang]
            n[i, own["bucket"].to_numpy("i8")] += own["n"].to_numpy("f8")
        self.likelihood = (n / n.sum(axis=1, keepdims=True)) if len(n) else n

    def mixture(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """(language, its share, shares of all languages believed to occur)."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, {}
        n = np.bincount(sequence_buckets(text), minlength=_BUCKETS)
        used = np.flatnonzero(n)
        n, p = n[used].astype("f8"), self.likelihood[:, used]
        single = np.log(p) @ n
        best = int(single.argmax())
        penalty = 5.0 * np.log(n.sum() + 1)
        chosen, reached = [best], single[best]
        shares = np.ones(1)
        # No mixture beats the best language at every sequence, so most texts end here.
        if np.log(p.max(axis=0)) @ n - reached > penalty:
            for other in np.argsort(-single, kind="stable").tolist():
                if other not in chosen:
                    trial, value = self._fit(p[[*chosen, other]], n)
                    if value - reached > penalty:
                        chosen, reached, shares = [*chosen, other], value, trial
        found = {self.languages[i]: float(s) for i, s in sorted(zip(chosen, shares))}
        lang = max(found, key=found.get)
        return lang, min(1.0, found[lang]), found

    @staticmethod
    def _fit(p: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, float]:
        shares = np.full(len(p), 1 / len(p))
        total = n.sum()
        for _ in range(_ROUNDS):
            joint = shares[:, None] * p
            new = (joint / joint.sum(axis=0)) @ n / total
            moved, shares = np.abs(new - shares).max(), new
            if moved < _ENOUGH:
                break
        return shares, float(np.log(shares @ p) @ n)


def identify_language(documents: DataFrame, model: LanguageModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`keep` columns, lang_pred, score and the believed mixture as `lang:share` text, for every row."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.select(*keep, F.col("text").alias("_text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1]]
                       + ["lang_pred string, score double, mixture string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [shared.value.mixture(t.as_py()) for t in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64()),
                 pa.array([",".join(f"{k}:{v:.3f}" for k, v in r[2].items()) for r in rows], pa.string())],
                [*keep, "lang_pred", "score", "mixture"])

    return kept.mapInArrow(run, schema)


def is_held_out() -> Column:
    """A fifth of the documents, by a checksum of the id, are kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out())
    found = identify_language(documents, LanguageModel(documents.filter("NOT held_out")), ("doc_id", "held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score", "mixture")


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """Drop null texts and texts without a letter; give documents without a label the predicted one.

    Languages are learned from the labelled texts, and a text in any other language counts as the most similar of them.
    Where no text has a label there is none to predict, so the labels stay null.
    """
    model = LanguageModel(documents)
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    plain = with_plain_names(documents, "text", "lang")
    found = identify_language(plain, model, (*plain.columns,)).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*plain.columns).toDF(*documents.columns)
