"""Identity sign-in detections: brute force, failure reports, impossible travel, watch lists.

A failure is any ResultType other than '0'. User names are compared in lower
case. Bins are fixed multiples of a step since the epoch, so a detection is a
single partial aggregate per (address or user, bin).
"""

from __future__ import annotations

import ipaddress

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.functions.net import cidr_lo_hi, ipv4_to_long
from skyfold.functions.stats import count_if
from skyfold.functions.time import bin_start, minutes_between, since
from skyfold.operators.windows import previous_in_order, rank_desc
from skyfold.session import prepare
from skyfold.sources.tables import read_table

# Network blocks watched by default (documentation ranges).
DEFAULT_WATCHLIST = ["203.0.113.0/24", "198.51.100.0/24"]


def signins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "signins")


def is_failure() -> Column:
    return F.col("ResultType") != "0"


def user() -> Column:
    return F.lower("UserPrincipalName")


def brute_force_signins(rows: DataFrame, threshold: int = 10, step="5 minutes") -> DataFrame:
    """Addresses with more than threshold failures in one bin."""
    fails = rows.filter(is_failure() & F.col("IPAddress").isNotNull())
    out = fails.groupBy("IPAddress", bin_start("TimeGenerated", step).alias("bin")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct(user()).alias("distinct_users"),
        F.min("TimeGenerated").alias("first_attempt"), F.max("TimeGenerated").alias("last_attempt"))
    out = out.filter(F.col("failures") > threshold)
    return out.withColumn("detail", F.concat(F.lit("IP "), F.col("IPAddress"), F.lit(" had "),
                                             F.col("failures").cast("string"), F.lit(" failed sign-ins")))


def signin_counts(rows: DataFrame, by: list[str], failed: bool = True, threshold: int = 0,
                  k: int | None = None) -> DataFrame:
    """Sign-ins (or only failures) per key, kept above threshold, optionally the top k by count."""
    picked = rows.filter(is_failure()) if failed else rows
    out = picked.groupBy(*by).agg(F.count(F.lit(1)).alias("signins")).filter(F.col("signins") > threshold)
    if k is not None:
        out = out.orderBy(F.col("signins").desc(), *[F.col(b).asc_nulls_last() for b in by]).limit(k)
    return out


def run_brute_force_signins(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    prepare(spark)
    return brute_force_signins(signins(spark, data_dir), threshold)


def run_brute_force_by_user(spark: SparkSession, data_dir: str, threshold: int = 10, step="5 minutes") -> DataFrame:
    prepare(spark)
    fails = signins(spark, data_dir).filter(is_failure())
    out = fails.groupBy(user().alias("user"), bin_start("TimeGenerated", step).alias("bin")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("IPAddress").alias("distinct_addresses"),
        F.min("TimeGenerated").alias("first_attempt"), F.max("TimeGenerated").alias("last_attempt"))
    return out.filter(F.col("failures") > threshold)


def run_failed_logins_by_user(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours",
                              threshold: int = 5) -> DataFrame:
    prepare(spark)
    fails = since(signins(spark, data_dir), "TimeGenerated", lookback, as_of).filter(is_failure())
    out = fails.groupBy(user().alias("user")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("IPAddress").alias("distinct_addresses"),
        F.sort_array(F.collect_set("Location")).alias("locations"))
    return out.filter(F.col("failures") > threshold)


def run_signin_failures_by_ip(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours",
                              k: int = 10) -> DataFrame:
    prepare(spark)
    fails = since(signins(spark, data_dir), "TimeGenerated", lookback, as_of).filter(is_failure())
    out = fails.groupBy("IPAddress").agg(F.count(F.lit(1)).alias("failures"))
    return out.orderBy(F.col("failures").desc(), F.col("IPAddress").asc_nulls_last()).limit(k)


def run_signin_failure_reasons(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours",
                               threshold: int = 10) -> DataFrame:
    prepare(spark)
    fails = since(signins(spark, data_dir), "TimeGenerated", lookback, as_of).filter(is_failure())
    reason = F.trim("ResultDescription")
    reason = F.when(reason != "", reason)
    out = fails.groupBy(user().alias("user"), "IPAddress", "ResultType", reason.alias("ResultDescription")).agg(
        F.count(F.lit(1)).alias("failures"))
    return out.filter(F.col("failures") > threshold)


def run_signins_per_hour(spark: SparkSession, data_dir: str, step="1 hour") -> DataFrame:
    prepare(spark)
    return signins(spark, data_dir).groupBy(bin_start("TimeGenerated", step).alias("bin")).agg(
        F.count(F.lit(1)).alias("signins"), count_if(is_failure()).alias("failures"))


def impossible_travel(rows: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Successful sign-ins from a new location less than max_minutes after the user's previous one."""
    ok = rows.filter(F.col("ResultType") == "0").select(
        "Id", user().alias("user"), "TimeGenerated", F.col("Location").alias("location"), "IPAddress")
    paired = previous_in_order(ok, ["user"], ["TimeGenerated", "Id"], ["TimeGenerated", "location"])
    gap = minutes_between("previous_TimeGenerated", "TimeGenerated")
    out = paired.withColumn("gap_minutes", gap.cast("long")).filter(
        F.col("location").isNotNull() & F.col("previous_location").isNotNull()
        & (F.col("location") != F.col("previous_location"))
        & (F.col("gap_minutes") > 0) & (F.col("gap_minutes") < max_minutes))
    return out.select("Id", "user", "TimeGenerated", "location", "previous_location", "gap_minutes", "IPAddress")


def run_impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return impossible_travel(signins(spark, data_dir))


def group_alerts(alerts: DataFrame, gap="1 hour") -> DataFrame:
    """Chain alerts per address into incidents: an alert joins the incident when its bin starts at
    most ``gap`` after the previous alert's last attempt.

    Alerts are already aggregates (at most one per address and bin), so a
    window per address stays small.
    """
    w = Window.partitionBy("IPAddress").orderBy("bin")
    prev_last = F.lag("last_attempt").over(w)
    new = F.when(prev_last.isNull() | (F.col("bin") > prev_last + F.expr(f"INTERVAL {gap}")), 1).otherwise(0)
    numbered = alerts.withColumn("_new", new).withColumn(
        "_incident", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("IPAddress", "_incident").agg(
        F.min("first_attempt").alias("first_attempt"), F.max("last_attempt").alias("last_attempt"),
        F.count(F.lit(1)).alias("alerts"), F.sum("failures").alias("failures")).drop("_incident")


def run_group_signin_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return group_alerts(brute_force_signins(signins(spark, data_dir)))


def watch_blocks(ip: Column, blocks: list[str]) -> Column:
    """The first listed block holding a valid IPv4 address, else null (pure expression, no join)."""
    n = ipv4_to_long(ip)
    out = F.lit(None).cast("string")
    for block in reversed(blocks):
        lo, hi = cidr_lo_hi(block)
        out = F.when(n.between(lo, hi), F.lit(block)).otherwise(out)
    return out


def run_watchlist_signins(spark: SparkSession, data_dir: str, watchlist: list[str] = DEFAULT_WATCHLIST) -> DataFrame:
    prepare(spark)
    for block in watchlist:
        ipaddress.ip_network(block, strict=False)
    rows = signins(spark, data_dir).withColumn("matched_block", watch_blocks(F.col("IPAddress"), watchlist))
    return rows.filter(F.col("matched_block").isNotNull()).select(
        "Id", "TimeGenerated", "UserPrincipalName", "IPAddress", "ResultType", "matched_block")


def run_signin_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    fails = signins(spark, data_dir).filter(is_failure()).groupBy(user().alias("user")).agg(
        F.count(F.lit(1)).alias("failures"))
    ops = read_table(spark, data_dir, "activity_log").filter(F.col("Caller").isNotNull()).groupBy(
        F.lower("Caller").alias("user")).agg(
        F.count(F.lit(1)).alias("operations"),
        count_if(F.col("ActivityStatusValue") == "Failure").alias("failed_operations"))
    both = fails.join(ops, "user").filter((F.col("failures") > 0) & (F.col("operations") > 0))
    scored = both.withColumn("score", (F.col("failures") + 2 * F.col("failed_operations") + F.col("operations")).cast("long"))
    return rank_desc(scored, "score", "rank")


SEVERITY_ORDER = {"High": 1, "Medium": 2, "Low": 3}


def run_incident_triage(spark: SparkSession, data_dir: str, as_of=None, open_for="24 hours",
                        k: int = 50) -> DataFrame:
    """The k newest open incidents from the sign-in detections, the most severe first.

    Brute-force incidents (entity: the address) and impossible-travel hits
    (entity: the user) form one incident list. Severity follows the failures
    behind an incident; an incident is open while its last activity is within
    ``open_for`` of as_of. Each row carries the incident counts of its
    severity and status.
    """
    prepare(spark)
    rows = signins(spark, data_dir)
    brute = group_alerts(brute_force_signins(rows)).select(
        F.lit("Brute-force sign-ins").alias("title"), F.col("IPAddress").alias("primary_entity"),
        F.lit("ip").alias("entity_type"), "first_attempt", "last_attempt", "failures")
    travel = impossible_travel(rows).select(
        F.lit("Impossible travel").alias("title"), F.col("user").alias("primary_entity"),
        F.lit("account").alias("entity_type"), F.col("TimeGenerated").alias("first_attempt"),
        F.col("TimeGenerated").alias("last_attempt"), F.lit(0).cast("long").alias("failures"))
    incidents = brute.unionByName(travel)
    if as_of is None:
        as_of = rows.agg(F.max("TimeGenerated")).first()[0]
    severity = (F.when(F.col("title") == "Impossible travel", "Medium")
                .when(F.col("failures") >= 50, "High").when(F.col("failures") >= 20, "Medium").otherwise("Low"))
    status = F.when(F.col("last_attempt") > F.lit(as_of) - F.expr(f"INTERVAL {open_for}"), "Open").otherwise("Closed")
    incidents = incidents.withColumns({"severity": severity, "status": status}).withColumn(
        "incident_id", F.sha2(F.concat_ws("|", "title", "primary_entity", F.col("first_attempt").cast("string")), 256))
    counts = incidents.groupBy("severity", "status").agg(F.count(F.lit(1)).alias("incidents_like_this"))
    rank = F.create_map(*[x for kv in SEVERITY_ORDER.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])[F.col("severity")]
    opened = incidents.filter(F.col("status") == "Open").join(F.broadcast(counts), ["severity", "status"])
    newest = opened.orderBy(F.col("last_attempt").desc(), "incident_id").limit(k)
    return newest.orderBy(rank, F.col("last_attempt").desc(), "incident_id").select(
        "incident_id", "title", "severity", "status", "primary_entity", "entity_type",
        "first_attempt", "last_attempt", "failures", "incidents_like_this")


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the sign-in reports return; the tests compare the Spark jobs with them.

SIGNINS_PER_HOUR_SQL = """
SELECT to_timestamp(floor(epoch(TimeGenerated) / 3600) * 3600) AS bin,
       count(*) AS signins,
       count(*) FILTER (WHERE ResultType <> '0') AS failures
FROM signins
GROUP BY 1
"""

BRUTE_FORCE_SIGNINS_SQL = """
SELECT IPAddress,
       to_timestamp(floor(epoch(TimeGenerated) / 300) * 300) AS bin,
       count(*) AS failures,
       count(DISTINCT lower(UserPrincipalName)) AS distinct_users,
       min(TimeGenerated) AS first_attempt,
       max(TimeGenerated) AS last_attempt,
       'IP ' || IPAddress || ' had ' || CAST(count(*) AS VARCHAR) || ' failed sign-ins' AS detail
FROM signins
WHERE ResultType <> '0' AND IPAddress IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 10
"""

IMPOSSIBLE_TRAVEL_SQL = """
WITH ok AS (
    SELECT Id, lower(UserPrincipalName) AS "user", TimeGenerated, Location AS location, IPAddress
    FROM signins WHERE ResultType = '0'),
paired AS (
    SELECT *, lag(TimeGenerated) OVER w AS prev_time, lag(location) OVER w AS previous_location
    FROM ok WINDOW w AS (PARTITION BY "user" ORDER BY TimeGenerated, Id)),
gaps AS (
    SELECT *, date_diff('minute', date_trunc('minute', prev_time), date_trunc('minute', TimeGenerated))
              AS gap_minutes
    FROM paired)
SELECT Id, "user", TimeGenerated, location, previous_location, gap_minutes, IPAddress
FROM gaps
WHERE location IS NOT NULL AND previous_location IS NOT NULL AND location <> previous_location
  AND gap_minutes > 0 AND gap_minutes < 60
"""

FAILED_LOGINS_BY_USER_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM signins)
SELECT lower(UserPrincipalName) AS "user", count(*) AS failures, count(DISTINCT IPAddress) AS distinct_addresses,
       list_sort(list_distinct(list(Location) FILTER (WHERE Location IS NOT NULL))) AS locations
FROM signins, bound
WHERE TimeGenerated > bound.m - INTERVAL 24 HOUR AND TimeGenerated <= bound.m AND ResultType <> '0'
GROUP BY 1
HAVING count(*) > 5
"""

SIGNIN_FAILURES_BY_IP_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM signins)
SELECT IPAddress, count(*) AS failures
FROM signins, bound
WHERE TimeGenerated > bound.m - INTERVAL 24 HOUR AND TimeGenerated <= bound.m AND ResultType <> '0'
GROUP BY 1
ORDER BY failures DESC, IPAddress ASC NULLS LAST
LIMIT 10
"""

BRUTE_FORCE_BY_USER_SQL = """
SELECT lower(UserPrincipalName) AS "user", to_timestamp(floor(epoch(TimeGenerated) / 300) * 300) AS bin,
       count(*) AS failures, count(DISTINCT IPAddress) AS distinct_addresses,
       min(TimeGenerated) AS first_attempt, max(TimeGenerated) AS last_attempt
FROM signins WHERE ResultType <> '0'
GROUP BY 1, 2
HAVING count(*) > 10
"""

SIGNIN_FAILURE_REASONS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM signins)
SELECT lower(UserPrincipalName) AS "user", IPAddress, ResultType,
       CASE WHEN trim(ResultDescription) <> '' THEN trim(ResultDescription) END AS ResultDescription,
       count(*) AS failures
FROM signins, bound
WHERE TimeGenerated > bound.m - INTERVAL 24 HOUR AND TimeGenerated <= bound.m AND ResultType <> '0'
GROUP BY 1, 2, 3, 4
HAVING count(*) > 10
"""

GROUP_SIGNIN_ALERTS_SQL = """
WITH alerts AS (""" + BRUTE_FORCE_SIGNINS_SQL + """),
flagged AS (
    SELECT *, CASE WHEN lag(last_attempt) OVER w IS NULL OR bin > lag(last_attempt) OVER w + INTERVAL 1 HOUR
                   THEN 1 ELSE 0 END AS new_incident
    FROM alerts WINDOW w AS (PARTITION BY IPAddress ORDER BY bin)),
numbered AS (
    SELECT *, sum(new_incident) OVER (PARTITION BY IPAddress ORDER BY bin ROWS UNBOUNDED PRECEDING) AS incident
    FROM flagged)
SELECT IPAddress, min(first_attempt) AS first_attempt, max(last_attempt) AS last_attempt, count(*) AS alerts,
       sum(failures) AS failures
FROM numbered GROUP BY IPAddress, incident
"""

SIGNIN_ACTIVITY_CORRELATION_SQL = """
WITH f AS (SELECT lower(UserPrincipalName) AS "user", count(*) AS failures FROM signins WHERE ResultType <> '0'
           GROUP BY 1),
o AS (SELECT lower(Caller) AS "user", count(*) AS operations,
             count(*) FILTER (WHERE ActivityStatusValue = 'Failure') AS failed_operations
      FROM activity_log WHERE Caller IS NOT NULL GROUP BY 1),
j AS (SELECT f."user", failures, operations, failed_operations, failures + 2 * failed_operations + operations AS score
      FROM f JOIN o ON o."user" = f."user" WHERE failures > 0 AND operations > 0)
SELECT *, CAST(rank() OVER (ORDER BY score DESC) AS INTEGER) AS rank FROM j
"""

WATCHLIST_SIGNINS_SQL = """
WITH s AS (
    SELECT *, CASE WHEN regexp_full_match(IPAddress,
                   '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
                   THEN CAST(split_part(IPAddress, '.', 1) AS BIGINT) * 16777216
                        + CAST(split_part(IPAddress, '.', 2) AS BIGINT) * 65536
                        + CAST(split_part(IPAddress, '.', 3) AS BIGINT) * 256
                        + CAST(split_part(IPAddress, '.', 4) AS BIGINT) END AS n
    FROM signins)
SELECT Id, TimeGenerated, UserPrincipalName, IPAddress, ResultType,
       CASE WHEN n BETWEEN 3405803776 AND 3405804031 THEN '203.0.113.0/24'
            WHEN n BETWEEN 3325256704 AND 3325256959 THEN '198.51.100.0/24' END AS matched_block
FROM s
WHERE n BETWEEN 3405803776 AND 3405804031 OR n BETWEEN 3325256704 AND 3325256959
"""
