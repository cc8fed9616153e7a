"""Find secrets: fixed patterns, and strings that look random to character Markov models.

Two first-order Markov models are trained from labelled samples: random strings (values that the fixed
patterns found) and ordinary identifiers (long runs of letters outside them). A run of key characters is a
secret when the random model explains it better by a wide log-likelihood ratio. Everything is plain
DataFrame work: matches are exploded to rows, their places are running sums of lengths, and the ratio of
each pair of characters comes from one small table.

Kinds: assign (a keyword with its value), access (access key ids), hex, and random for what the models add.
Runs of digits alone, such as card numbers, are no secrets.
Spans are code points, end exclusive; random ones never overlap the others. Null and empty texts have none.
Repeated rows get equal results, and an empty table an empty result. Without samples only the patterns count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.llm.storage import saved
from skyfold.sources.tables import read_table

# Kind, pattern; possessive runs keep long texts linear.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]++)"""),
    ("access", r"AKIA[A-Z0-9]{16,}+"),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    ("random", r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+"),
)
_KINDS = [kind for kind, _ in PATTERNS]
_LEAST_VALUE = 6
_CODES = 128
_SMOOTHING = 10.0


def _matches(text: Column) -> Column:
    """Every match of every pattern: its kind, number, text, and the length of the text since the match before."""
    def of(kind: int, pattern: str) -> Column:
        matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.char_length(gap))
        numbered = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, gap: F.struct(m.alias("match"), gap.alias("gap")))
        return F.when(text.rlike(pattern), F.transform(numbered, lambda x, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), x["match"].alias("match"), x["gap"].alias("gap"))))

    return F.flatten(F.array_compact(F.array(*[of(kind, pattern) for kind, (_, pattern) in enumerate(PATTERNS)])))


def find_matches(documents: DataFrame) -> DataFrame:
    """One row per match with its span (row, doc_id, kind, start, end, match); one with nulls for a text without any."""
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    each = rows.select("row", "doc_id", F.explode_outer(_matches(F.col("text"))).alias("x")).select("row", "doc_id", "x.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    n = F.char_length("match")
    return each.withColumn("end", F.sum(F.col("gap") + n).over(so_far)).select(
        "row", "doc_id", "kind", (F.col("end") - n).alias("start"), "end", "match")


def _value(kind: Column, match: Column) -> Column:
    return F.when(kind == 0, F.regexp_extract(match, PATTERNS[0][1], 1)).otherwise(match)


def labelled_samples(matches: DataFrame, most: int) -> DataFrame:
    """At most `most` different strings of each label, chosen by hash: pattern values, and runs of letters alone."""
    value = _value(F.col("kind"), F.col("match"))
    random = matches.filter("kind < 3").select(value.alias("value"), F.lit(True).alias("random")).filter(F.char_length("value") >= 16)
    ordinary = matches.filter("kind = 3").select(F.col("match").alias("value"), F.lit(False).alias("random")).filter(
        ~F.col("value").rlike("[0-9+/=]"))
    return random.distinct().orderBy(F.xxhash64("value"), "value").limit(most).unionByName(
        ordinary.distinct().orderBy(F.xxhash64("value"), "value").limit(most))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of each pair of character codes (0: the start), row by row.

    A pair's probability is its share after the first character, smoothed by the share of the second in all strings.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c))
    pairs = F.zip_with(F.concat(F.array(F.lit(0)), F.slice(codes, 1, F.size(codes) - 1)), codes, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    counted = samples.filter("value <> ''").select("random", F.explode(pairs).alias("p")).filter(
        "p.a BETWEEN 0 AND 127 AND p.b BETWEEN 1 AND 127").groupBy("random", "p.a", "p.b").count()
    seen = {(r["random"], r["a"], r["b"]): r["count"] for r in counted.collect()}  # 32,768 rows at most
    ratios = [0.0] * _CODES ** 2
    for random, sign in ((True, 1), (False, -1)):
        after, single = [0.0] * _CODES, [0.5] * _CODES
        for (label, a, b), n in seen.items():
            if label == random:
                after[a] += n
                single[b] += n
        total = sum(single)
        for i in range(_CODES ** 2):
            a, b = divmod(i, _CODES)
            p = (seen.get((random, a, b), 0) + _SMOOTHING * single[b] / total) / (after[a] + _SMOOTHING)
            ratios[i] += sign * math.log(p)
    return ratios


def random_score(value: Column, ratios: list[float]) -> Column:
    """Sum of the ratios over a string's characters."""
    table = F.lit(ratios)
    step = lambda state, code: F.struct(
        code.alias("code"), (state["sum"] + F.coalesce(F.get(table, state["code"] * _CODES + code), F.lit(0.0))).alias("sum"))
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    return F.aggregate(codes, F.struct(F.lit(0).alias("code"), F.lit(0.0).alias("sum")), step)["sum"]


def find_secrets(documents: DataFrame, most_samples: int = 20_000, least_ratio: float = 12.0) -> DataFrame:
    """Per document: counts by kind, all spans as kind:start:end, and a digest of the pattern spans.

    `most_samples` bounds the labelled strings of each kind that train the models; `least_ratio` is the
    log-likelihood ratio from which a string counts as random.
    """
    matches = saved(find_matches(documents), "secrets")
    ratios = train_ratios(labelled_samples(matches, most_samples))
    kind = F.col("kind")
    valid = F.when(kind == 0, F.char_length(_value(kind, F.col("match"))) >= _LEAST_VALUE).when(
        kind < 3, F.lit(True)).otherwise(random_score(F.col("match"), ratios) >= least_ratio)
    span = F.when(valid, F.struct("start", "kind", "end"))
    by_row = matches.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("all"))
    base = F.filter("all", lambda s: s["kind"] < 3)
    free = F.filter("all", lambda s: (s["kind"] < 3) | ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    names = F.array(*map(F.lit, _KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{_KINDS[k]}")
    return by_row.withColumn("base", base).withColumn("spans", free).select(
        "doc_id", count(0), count(1), count(2), F.sha2(text(F.col("base")), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"), count(3))


def run_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"))
