"""Block or allow web pages by rules, and carry the decisions over to aliases.

A rule names a host and the start of a path; it fits that host and its subdomains, and the longest fitting
rule decides. Addresses that redirect to each other or name one canonical address are the same page, and so
are the usual spellings of one address (`www.` and `m.`, a slash or `.html` at the end). Connected components
over these edges make the groups of aliases. An address that no rule fits is blocked if a rule blocks one of
its aliases and no rule allows any of them; otherwise it is allowed.

Null urls and urls without `://` have an empty host and path and are allowed. Repeated rows get equal
results, and an empty table an empty result. Null html has no links.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.graph import connected_components
from skyfold.llm.storage import saved
from skyfold.sources.tables import read_table


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The address in a canonical link and in a refresh by the page itself.
_CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""",
              r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)""")


def host_and_path(url: Column) -> tuple[Column, Column]:
    rest = F.coalesce(F.get(F.split(url, "://", 2), 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _usual_spelling(address: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(address, r"^(www|m)\.(?=[^/]*\.)", ""), r"(/index)?(\.html?|/)$", "")


def alias_edges(pages: DataFrame) -> DataFrame:
    """(address, other) for redirects, canonical links and spellings; pages has address, host, path and html."""
    pattern = [F.regexp_extract("html", p, 1) for p in _CANONICAL]
    linked = pages.select("address", "host", "path", F.explode(F.array(*pattern)).alias("to")).filter("to <> ''")
    to = F.col("to")
    full = F.when(to.contains("://"), to).when(to.startswith("//"), F.concat(F.lit("http:"), to)).when(
        to.startswith("/"), F.concat(F.lit("http://"), "host", to)).otherwise(
        F.concat(F.lit("http://"), "host", F.regexp_replace("path", r"[^/]*$", ""), to))
    links = linked.select("address", F.concat(*host_and_path(full)).alias("other")).distinct()
    both = pages.select("address").union(links.select("other")).distinct()
    return links.union(both.select("address", _usual_spelling(F.col("address"))))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, via_alias) for every page."""
    host, path = host_and_path(F.col("url"))
    named = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn("address", F.concat("host", "path"))
    groups = saved(connected_components(alias_edges(named.filter("host <> ''"))), "url-filter")
    # Every address of a group counts, whether or not its page is in the table.
    addresses = groups.select("root", "node").union(groups.select("root", "root").distinct())
    decided = addresses.withColumn("verdict", fitting_rule(F.regexp_extract("node", r"^([^/]*)", 1), F.regexp_extract("node", r"(/.*)$", 1), rules)["verdict"])
    verdicts = decided.groupBy("root").agg(
        F.when(F.max(F.col("verdict") == "allow"), "allow").otherwise(F.max("verdict")).alias("shared")).filter("shared IS NOT NULL")
    shared = addresses.join(verdicts, "root").select(F.col("node").alias("address"), "shared")
    judged = named.drop("html").withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules)).join(shared, "address", "left")
    return judged.select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict"),
        (F.col("own").isNull() & F.col("shared").isNotNull()).alias("via_alias"))


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict for every page."""
    return filter_urls(read_table(spark, data_dir, "pages"))
