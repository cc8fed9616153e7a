"""Web server access logs: parse combined-format lines, report top clients and missing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Combined log format: client, identity, user, [time], "request", status, bytes.
ACCESS_LINE = r'^(\S+) (\S+) (\S+) \[([^\]]+)\] "(\S+) (\S+) ([^"]*)" (\d{3}) (\S+)'


def parse_access_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """One typed row per line; lines that do not match the format keep null fields."""
    x = F.col(col)
    part = {i: F.regexp_extract(x, ACCESS_LINE, i) for i in range(1, 10)}
    ok = x.rlike(ACCESS_LINE)
    return lines.select(
        x.alias("line"),
        F.when(ok, part[1]).alias("client"),
        F.when(ok, F.try_to_timestamp(part[4], F.lit("dd/MMM/yyyy:HH:mm:ss Z"))).alias("time"),
        F.when(ok, part[5]).alias("method"), F.when(ok, part[6]).alias("path"),
        F.when(ok, part[8].cast("int")).alias("status"),
        F.when(ok & (part[9] != "-"), part[9].try_cast("long")).alias("bytes"))


def access_log_report(parsed: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest clients and every 404 line, as one table with a section column."""
    top = parsed.filter(F.col("client").isNotNull()).groupBy("client").agg(F.count(F.lit(1)).alias("requests"))
    top = top.orderBy(F.col("requests").desc(), F.col("client")).limit(k).select(
        F.lit("top_client").alias("section"), "client", "requests",
        F.lit(None).cast("timestamp").alias("time"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("line"))
    missing = parsed.filter(F.col("status") == 404).select(
        F.lit("not_found").alias("section"), "client", F.lit(None).cast("long").alias("requests"),
        "time", "path", "line")
    return top.unionByName(missing)
