"""Network flow analytics, security-rule evaluation and client rate limiting.

Flow reports read the flow log rows (SubType_s 'FlowLog') of a look-back
span whose bounds are pushed to the scan. Rule evaluation explodes the
security rules of the inventory into one row per (group, rule, port entry):
a table that grows with the inventory, not with the flows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.functions.net import cidr_bounds, ipv4_to_long
from skyfold.functions.stats import count_if
from skyfold.functions.time import bin_start, since
from skyfold.session import prepare
from skyfold.sources.tables import read_table

NSG_TYPE = "Microsoft.Network/networkSecurityGroups"

# Source prefixes that mean "anywhere on the internet".
INTERNET_SOURCES = ["*", "0.0.0.0/0", "Internet", "Any"]

# Destination ports treated as sensitive when open to the internet.
SENSITIVE_PORTS = ["22", "3389", "23", "21", "1433", "3306", "5432", "6379", "27017"]


def flows(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour") -> DataFrame:
    rows = read_table(spark, data_dir, "net_flows")
    return since(rows, "TimeGenerated", lookback, as_of).filter(F.col("SubType_s") == "FlowLog")


def zero_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def run_top_talkers(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour", k: int = 10) -> DataFrame:
    prepare(spark)
    out = flows(spark, data_dir, as_of, lookback).groupBy("SrcIP_s").agg(
        F.sum(zero_if_null("BytesSentD_d") + zero_if_null("BytesReceivedD_d")).alias("total_bytes"),
        F.count(F.lit(1)).alias("flows"))
    return out.orderBy(F.col("total_bytes").desc(), F.col("SrcIP_s").asc_nulls_first()).limit(k)


def run_denied_flows(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour") -> DataFrame:
    prepare(spark)
    rows = flows(spark, data_dir, as_of, lookback).filter(F.col("FlowStatus_s") == "D")
    return rows.select("TimeGenerated", "SrcIP_s", "DestIP_s", "DestPort_d", "L4Protocol_s", "NSGName_s",
                       "NSGRule_s", "FlowDirection_s").orderBy(F.col("TimeGenerated").desc())


def run_port_scans(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour",
                   threshold: int = 20) -> DataFrame:
    prepare(spark)
    out = flows(spark, data_dir, as_of, lookback).groupBy("SrcIP_s").agg(
        F.count_distinct("DestPort_d").alias("distinct_ports"),
        F.count_distinct("DestIP_s").alias("distinct_targets"),
        F.count(F.lit(1)).alias("flows"), count_if(F.col("FlowStatus_s") == "D").alias("denied"))
    return out.filter(F.col("distinct_ports") > threshold)


def run_top_ports(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours", k: int = 20) -> DataFrame:
    prepare(spark)
    out = flows(spark, data_dir, as_of, lookback).groupBy("DestPort_d", "L4Protocol_s").agg(
        F.count(F.lit(1)).alias("flows"))
    return out.orderBy(F.col("flows").desc(), F.col("DestPort_d").asc_nulls_last(),
                       F.col("L4Protocol_s").asc_nulls_last()).limit(k)


def run_subnet_matrix(spark: SparkSession, data_dir: str, as_of=None, lookback="1 hour") -> DataFrame:
    prepare(spark)
    return flows(spark, data_dir, as_of, lookback).groupBy("SrcSubnet_s", "DestSubnet_s").agg(
        F.count(F.lit(1)).alias("flows"), count_if(F.col("FlowStatus_s") == "A").alias("allowed"),
        count_if(F.col("FlowStatus_s") == "D").alias("denied"))


def run_traffic_direction(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours",
                          step="1 hour") -> DataFrame:
    prepare(spark)
    d = F.col("FlowDirection_s")
    return flows(spark, data_dir, as_of, lookback).groupBy(bin_start("TimeGenerated", step).alias("bin")).agg(
        F.sum(F.when(d == "I", zero_if_null("BytesReceivedD_d")).otherwise(0.0)).alias("inbound_bytes"),
        F.sum(F.when(d == "O", zero_if_null("BytesSentD_d")).otherwise(0.0)).alias("outbound_bytes"))


# ---------------------------------------------------------------- security rules

def rule_ports(inventory: DataFrame) -> DataFrame:
    """One row per security group, rule and destination port entry (single range first, then the list)."""
    groups = inventory.filter(F.col("type") == NSG_TYPE)
    rules = groups.select(F.col("id").alias("nsg_id"), F.col("name").alias("nsg_name"),
                          F.explode("security_rules").alias("r"))
    ports = F.filter(F.concat(F.array(F.col("r.destination_port_range")),
                              F.coalesce(F.col("r.destination_port_ranges"), F.array().cast("array<string>"))),
                     lambda p: p.isNotNull())
    return rules.select(
        "nsg_id", "nsg_name", F.col("r.name").alias("rule"), F.col("r.priority").alias("priority"),
        F.col("r.access").alias("access"), F.col("r.direction").alias("direction"),
        F.col("r.protocol").alias("protocol"), F.col("r.source_address_prefix").alias("source"),
        F.posexplode(ports).alias("port_no", "port"))


def exposed_rules(inventory: DataFrame, ports: list[str] = SENSITIVE_PORTS) -> DataFrame:
    entries = rule_ports(inventory)
    open_ = ((F.col("access") == "Allow") & (F.col("direction") == "Inbound")
             & F.col("source").isin(INTERNET_SOURCES) & ((F.col("port") == "*") | F.col("port").isin(ports)))
    return entries.filter(open_).select("nsg_id", "nsg_name", "rule", "priority", "port", "source")


def run_exposed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return exposed_rules(read_table(spark, data_dir, "resource_inventory"))


def port_covers(entry: Column, port: Column) -> Column:
    """A rule port entry '*', 'n' or 'a-b' holds the port."""
    lo = F.substring_index(entry, "-", 1).try_cast("long")
    hi = F.substring_index(entry, "-", -1).try_cast("long")
    p = port.cast("long")
    exact = (port == F.floor(port)) & (entry.try_cast("long") == p)
    ranged = entry.contains("-") & (port == F.floor(port)) & p.between(lo, hi)
    return (entry == "*") | exact | ranged


def flow_rule_match(flow_rows: DataFrame, inventory: DataFrame) -> DataFrame:
    """The covering rule with the smallest priority (ties by name) for every flow row.

    The rule depends only on the flow's signature (group, direction,
    protocol, source address, port), so the distinct signatures are matched
    against the rule entries, the best rule is kept per signature, and the
    result is joined back to every flow row (repeats kept).
    """
    sig_cols = ["_nsg", "FlowDirection_s", "L4Protocol_s", "SrcIP_s", "DestPort_d"]
    keyed = flow_rows.withColumn("_nsg", F.lower("NSGName_s"))
    signatures = keyed.select(*sig_cols).distinct()
    entries = rule_ports(inventory).withColumn("_rule_nsg", F.lower("nsg_name")).withColumn(
        "_dir", F.when(F.lower("direction") == "inbound", "I").when(F.lower("direction") == "outbound", "O"))
    lo, hi = cidr_bounds(F.col("source"))
    entries = entries.withColumns({"_src_lo": lo, "_src_hi": hi})
    proto = F.lower("protocol")
    flow_proto = F.when(F.col("L4Protocol_s") == "T", "tcp").when(F.col("L4Protocol_s") == "U", "udp")
    src = ipv4_to_long(F.col("SrcIP_s"))
    covers = ((proto == "*") | (proto == flow_proto)) & (
        F.col("source").isin("*", "Internet", "Any") | src.between(F.col("_src_lo"), F.col("_src_hi"))
    ) & port_covers(F.col("port"), F.col("DestPort_d"))
    cand = signatures.join(entries,
                           (F.col("_nsg") == F.col("_rule_nsg")) & (F.col("FlowDirection_s") == F.col("_dir")))
    best = cand.filter(covers).groupBy(*sig_cols).agg(
        F.min(F.struct("priority", "rule", "access")).alias("_best"))
    best = best.select(*[F.col(c).alias(f"_b{i}") for i, c in enumerate(sig_cols)], "_best")
    cond = [F.col(c).eqNullSafe(F.col(f"_b{i}")) for i, c in enumerate(sig_cols)]
    joined = keyed.join(best, cond, "left")
    return joined.select("TimeGenerated", "SrcIP_s", "DestIP_s", "DestPort_d", "NSGName_s",
                         F.col("_best.rule").alias("rule"), F.col("_best.priority").alias("priority"),
                         F.col("_best.access").alias("access"))


def run_flow_rule_match(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    rows = read_table(spark, data_dir, "net_flows").filter(F.col("SubType_s") == "FlowLog")
    return flow_rule_match(rows, read_table(spark, data_dir, "resource_inventory"))


# ---------------------------------------------------------------- rate limiting

def sliding_rate_limit(rows: DataFrame, key: str, ts: str, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    """For each row, the rows of its key in the open interval (t - window, t) and the verdict.

    Rows are cut into buckets of one window length. A row's interval lies in
    its own bucket and the one before, so every bucket is processed together
    with a copy of the previous bucket's rows: the window sort never holds
    more than two buckets of one key, however hot the key is.
    """
    us = window_seconds * 1_000_000
    t = F.unix_micros(F.col(ts))
    base = rows.filter(F.col(key).isNotNull()).withColumn("_t", t).withColumn("_bucket", F.floor(F.col("_t") / us))
    own = base.withColumn("_own", F.lit(True))
    carried = base.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    both = own.unionByName(carried)
    frame = Window.partitionBy(key, "_bucket").orderBy("_t").rangeBetween(-(us - 1), -1)
    counted = both.withColumns({"n": F.count(F.lit(1)).over(frame), "_first": F.min("_t").over(frame)})
    out = counted.filter("_own").withColumn("allowed", F.col("n") < limit).withColumn(
        "remaining", F.greatest(F.lit(0), F.lit(limit) - F.col("n") - 1).cast("long")).withColumn(
        "reset_at", F.timestamp_micros(F.coalesce(F.col("_first"), F.col("_t")) + us))
    return out.drop("_t", "_bucket", "_own", "_first")


def run_request_rate_limit(spark: SparkSession, data_dir: str, limit: int = 100, window_seconds: int = 60) -> DataFrame:
    prepare(spark)
    reqs = read_table(spark, data_dir, "app_requests").select("id", "client_IP", "timestamp")
    return sliding_rate_limit(reqs, "client_IP", "timestamp", limit, window_seconds).select(
        "id", "client_IP", "timestamp", "n", "allowed", "remaining", "reset_at")


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the reports return; the tests compare the Spark jobs with them.

TOP_TALKERS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM net_flows),
recent AS (
    SELECT f.* FROM net_flows f, bound
    WHERE f.TimeGenerated > bound.m - INTERVAL 1 HOUR AND f.TimeGenerated <= bound.m AND SubType_s = 'FlowLog')
SELECT SrcIP_s, sum(coalesce(BytesSentD_d, 0) + coalesce(BytesReceivedD_d, 0)) AS total_bytes, count(*) AS flows
FROM recent
GROUP BY SrcIP_s
ORDER BY total_bytes DESC, SrcIP_s ASC NULLS FIRST
LIMIT 10
"""

SUBNET_MATRIX_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM net_flows),
recent AS (
    SELECT f.* FROM net_flows f, bound
    WHERE f.TimeGenerated > bound.m - INTERVAL 1 HOUR AND f.TimeGenerated <= bound.m AND SubType_s = 'FlowLog')
SELECT SrcSubnet_s, DestSubnet_s, count(*) AS flows,
       count(*) FILTER (WHERE FlowStatus_s = 'A') AS allowed,
       count(*) FILTER (WHERE FlowStatus_s = 'D') AS denied
FROM recent
GROUP BY 1, 2
"""

REQUEST_RATE_LIMIT_SQL = """
SELECT a.id, a.client_IP, a."timestamp",
       count(b.id) AS n,
       count(b.id) < 100 AS allowed,
       greatest(0, 100 - count(b.id) - 1) AS remaining,
       coalesce(min(b."timestamp"), a."timestamp") + INTERVAL 60 SECOND AS reset_at
FROM app_requests a
LEFT JOIN app_requests b
  ON a.client_IP = b.client_IP
 AND b."timestamp" > a."timestamp" - INTERVAL 60 SECOND AND b."timestamp" < a."timestamp"
WHERE a.client_IP IS NOT NULL
GROUP BY a.id, a.client_IP, a."timestamp"
"""

PORT_SCANS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM net_flows),
recent AS (
    SELECT f.* FROM net_flows f, bound
    WHERE f.TimeGenerated > bound.m - INTERVAL 1 HOUR AND f.TimeGenerated <= bound.m AND SubType_s = 'FlowLog')
SELECT SrcIP_s, count(DISTINCT DestPort_d) AS distinct_ports, count(DISTINCT DestIP_s) AS distinct_targets,
       count(*) AS flows, count(*) FILTER (WHERE FlowStatus_s = 'D') AS denied
FROM recent
GROUP BY 1
HAVING count(DISTINCT DestPort_d) > 20
"""

TOP_PORTS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM net_flows),
recent AS (
    SELECT f.* FROM net_flows f, bound
    WHERE f.TimeGenerated > bound.m - INTERVAL 24 HOUR AND f.TimeGenerated <= bound.m AND SubType_s = 'FlowLog')
SELECT DestPort_d, L4Protocol_s, count(*) AS flows
FROM recent
GROUP BY 1, 2
ORDER BY flows DESC, DestPort_d ASC NULLS LAST, L4Protocol_s ASC NULLS LAST
LIMIT 20
"""

TRAFFIC_DIRECTION_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM net_flows),
recent AS (
    SELECT f.* FROM net_flows f, bound
    WHERE f.TimeGenerated > bound.m - INTERVAL 24 HOUR AND f.TimeGenerated <= bound.m AND SubType_s = 'FlowLog')
SELECT to_timestamp(floor(epoch(TimeGenerated) / 3600) * 3600) AS bin,
       sum(CASE WHEN FlowDirection_s = 'I' THEN coalesce(BytesReceivedD_d, 0) ELSE 0 END) AS inbound_bytes,
       sum(CASE WHEN FlowDirection_s = 'O' THEN coalesce(BytesSentD_d, 0) ELSE 0 END) AS outbound_bytes
FROM recent
GROUP BY 1
"""

DENIED_FLOWS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM net_flows)
SELECT TimeGenerated, SrcIP_s, DestIP_s, DestPort_d, L4Protocol_s, NSGName_s, NSGRule_s, FlowDirection_s
FROM net_flows, bound
WHERE TimeGenerated > bound.m - INTERVAL 1 HOUR AND TimeGenerated <= bound.m
  AND SubType_s = 'FlowLog' AND FlowStatus_s = 'D'
"""

EXPOSED_RULES_SQL = """
WITH rules AS (
    SELECT id AS nsg_id, name AS nsg_name, unnest(security_rules) AS r
    FROM resource_inventory WHERE type = 'Microsoft.Network/networkSecurityGroups'),
ports AS (
    SELECT nsg_id, nsg_name, r.name AS rule, r.priority AS priority, r.access AS access, r.direction AS direction,
           r.source_address_prefix AS source,
           unnest(list_filter(list_concat([r.destination_port_range], coalesce(r.destination_port_ranges, [])),
                              lambda p: p IS NOT NULL)) AS port
    FROM rules)
SELECT nsg_id, nsg_name, rule, priority, port, source FROM ports
WHERE access = 'Allow' AND direction = 'Inbound' AND source IN ('*', '0.0.0.0/0', 'Internet', 'Any')
  AND (port = '*' OR port IN ('22', '3389', '23', '21', '1433', '3306', '5432', '6379', '27017'))
"""

FLOW_RULE_MATCH_SQL = """
WITH flows AS (SELECT *, row_number() OVER () AS rid,
                      CASE WHEN regexp_full_match(trim(SrcIP_s),
                           '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
                           THEN CAST(split_part(trim(SrcIP_s), '.', 1) AS BIGINT) * 16777216
                                + CAST(split_part(trim(SrcIP_s), '.', 2) AS BIGINT) * 65536
                                + CAST(split_part(trim(SrcIP_s), '.', 3) AS BIGINT) * 256
                                + CAST(split_part(trim(SrcIP_s), '.', 4) AS BIGINT) END AS src_n
               FROM net_flows WHERE SubType_s = 'FlowLog'),
rules AS (
    SELECT lower(name) AS nsg, unnest(security_rules) AS r
    FROM resource_inventory WHERE type = 'Microsoft.Network/networkSecurityGroups'),
entries AS (
    SELECT nsg, r.name AS rule, r.priority AS priority, r.access AS access,
           CASE lower(r.direction) WHEN 'inbound' THEN 'I' WHEN 'outbound' THEN 'O' END AS dir,
           lower(r.protocol) AS proto, r.source_address_prefix AS source,
           unnest(list_filter(list_concat([r.destination_port_range], coalesce(r.destination_port_ranges, [])),
                              lambda p: p IS NOT NULL)) AS port
    FROM rules),
cidrs AS (
    SELECT *, CASE WHEN regexp_full_match(trim(source), '[0-9.]+/([0-9]|[12][0-9]|3[0-2])')
                    AND regexp_full_match(split_part(trim(source), '/', 1),
                        '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])([.](25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
                   THEN CAST(split_part(split_part(trim(source), '/', 1), '.', 1) AS BIGINT) * 16777216
                        + CAST(split_part(split_part(trim(source), '/', 1), '.', 2) AS BIGINT) * 65536
                        + CAST(split_part(split_part(trim(source), '/', 1), '.', 3) AS BIGINT) * 256
                        + CAST(split_part(split_part(trim(source), '/', 1), '.', 4) AS BIGINT) END AS base,
              CAST(pow(2, 32 - TRY_CAST(split_part(trim(source), '/', 2) AS INTEGER)) AS BIGINT) AS size
    FROM entries),
bounded AS (SELECT *, base - base % size AS lo, base - base % size + size - 1 AS hi FROM cidrs),
cand AS (
    SELECT f.rid, e.rule, e.priority, e.access
    FROM flows f JOIN bounded e ON e.nsg = lower(f.NSGName_s) AND e.dir = f.FlowDirection_s
    WHERE (e.proto = '*' OR e.proto = CASE f.L4Protocol_s WHEN 'T' THEN 'tcp' WHEN 'U' THEN 'udp' END)
      AND (e.source IN ('*', 'Internet', 'Any') OR f.src_n BETWEEN e.lo AND e.hi)
      AND (e.port = '*'
           OR (f.DestPort_d = floor(f.DestPort_d) AND TRY_CAST(e.port AS BIGINT) = CAST(f.DestPort_d AS BIGINT))
           OR (contains(e.port, '-') AND f.DestPort_d = floor(f.DestPort_d)
               AND CAST(f.DestPort_d AS BIGINT) BETWEEN TRY_CAST(split_part(e.port, '-', 1) AS BIGINT)
                                                    AND TRY_CAST(regexp_extract(e.port, '[^-]*$') AS BIGINT)))),
best AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY rid ORDER BY priority, rule, access) = 1)
SELECT f.TimeGenerated, f.SrcIP_s, f.DestIP_s, f.DestPort_d, f.NSGName_s, b.rule, b.priority, b.access
FROM flows f LEFT JOIN best b ON b.rid = f.rid
"""
