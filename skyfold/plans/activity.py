"""Control-plane audit reports over the activity log.

Every report but the after-hours one looks back a span from ``as_of`` (by
default the newest TimeGenerated); the bound is a literal filter that reaches
the Parquet scan. Counts are partial aggregates, so a busy caller or
operation is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.time import bin_start, since
from skyfold.session import prepare
from skyfold.sources.tables import read_table

# Directory operations treated as sensitive when run outside business hours.
SENSITIVE_DIRECTORY_OPERATIONS = ["Add member to role", "Reset user password", "Delete user"]

# Privileged control-plane operations, compared case-insensitively.
PRIVILEGED_OPERATIONS = [
    "Microsoft.Authorization/roleAssignments/write",
    "Microsoft.KeyVault/vaults/secrets/write",
    "Microsoft.Compute/virtualMachines/delete",
]

DETAIL_COLUMNS = ["TimeGenerated", "CorrelationId", "Caller", "OperationNameValue", "ResourceGroup", "Resource"]


def activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_log")


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("TimeGenerated").desc(), F.col("CorrelationId").asc_nulls_first())


def after_hours_admin(rows: DataFrame, open_hour: int = 8, close_hour: int = 18) -> DataFrame:
    """Sensitive directory changes before open_hour, after close_hour (the whole closing hour is
    business time) or at weekends, with the acting user."""
    hour = F.hour("TimeGenerated")
    dow = F.dayofweek("TimeGenerated") - 1
    picked = rows.filter((F.col("Category") == "Audit")
                         & F.col("OperationNameValue").isin(SENSITIVE_DIRECTORY_OPERATIONS)
                         & ((hour < open_hour) | (hour > close_hour) | dow.isin(0, 6)))
    return picked.select(
        "TimeGenerated", "CorrelationId", "OperationNameValue",
        F.col("InitiatedBy.user.userPrincipalName").alias("initiated_by"),
        "ActivityStatusValue", hour.alias("hour"), dow.alias("day_of_week"))


def run_after_hours_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return after_hours_admin(activity(spark, data_dir))


def activity_counts(rows: DataFrame, k: int = 10) -> DataFrame:
    """Top k operations by rows; names grouped case-insensitively, reported as stored."""
    out = rows.groupBy(F.lower("OperationNameValue").alias("_op")).agg(
        F.min("OperationNameValue").alias("operation"), F.count(F.lit(1)).alias("operations"))
    return out.orderBy(F.col("operations").desc(), F.col("_op").asc_nulls_first()).limit(k).drop("_op")


def run_activity_counts(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours",
                        k: int = 10) -> DataFrame:
    prepare(spark)
    return activity_counts(since(activity(spark, data_dir), "TimeGenerated", lookback, as_of), k)


def run_activity_by_caller(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours") -> DataFrame:
    prepare(spark)
    rows = since(activity(spark, data_dir), "TimeGenerated", lookback, as_of)
    ip = F.when(F.col("CallerIpAddress") != "", F.col("CallerIpAddress"))
    return rows.groupBy("Caller", "ActivityStatusValue").agg(
        F.count(F.lit(1)).alias("operations"), F.count_distinct(ip).alias("addresses"))


def run_failed_operations(spark: SparkSession, data_dir: str, as_of=None, lookback="24 hours",
                          k: int | None = 20) -> DataFrame:
    prepare(spark)
    rows = since(activity(spark, data_dir), "TimeGenerated", lookback, as_of)
    out = newest_first(rows.filter(F.col("ActivityStatusValue") == "Failure").select(*DETAIL_COLUMNS))
    return out.limit(k) if k is not None else out


def run_role_changes(spark: SparkSession, data_dir: str, as_of=None, lookback="7 days") -> DataFrame:
    prepare(spark)
    rows = since(activity(spark, data_dir), "TimeGenerated", lookback, as_of)
    picked = rows.filter(F.lower("OperationNameValue").contains("roleassignments"))
    return newest_first(picked.select("TimeGenerated", "CorrelationId", "Caller", "OperationNameValue",
                                      "ActivityStatusValue", "ResourceGroup"))


def run_resource_deletions(spark: SparkSession, data_dir: str, as_of=None, lookback="7 days") -> DataFrame:
    prepare(spark)
    rows = since(activity(spark, data_dir), "TimeGenerated", lookback, as_of)
    picked = rows.filter((F.col("ActivityStatusValue") == "Success")
                         & F.lower("OperationNameValue").endswith("/delete"))
    return newest_first(picked.select(*DETAIL_COLUMNS))


def run_privileged_operations(spark: SparkSession, data_dir: str, as_of=None, lookback="7 days",
                              operations: list[str] = PRIVILEGED_OPERATIONS) -> DataFrame:
    prepare(spark)
    rows = since(activity(spark, data_dir), "TimeGenerated", lookback, as_of)
    picked = rows.filter((F.col("ActivityStatusValue") == "Success")
                         & F.lower("OperationNameValue").isin([o.lower() for o in operations]))
    return newest_first(picked.select(*DETAIL_COLUMNS))


def run_activity_trend(spark: SparkSession, data_dir: str, as_of=None, lookback="7 days",
                       step="1 hour") -> DataFrame:
    prepare(spark)
    rows = since(activity(spark, data_dir), "TimeGenerated", lookback, as_of)
    return rows.groupBy(bin_start("TimeGenerated", step).alias("bin"), "ActivityStatusValue").agg(
        F.count(F.lit(1)).alias("operations"))


def run_change_volume(spark: SparkSession, data_dir: str, as_of=None, lookback="30 days") -> DataFrame:
    prepare(spark)
    rows = since(activity(spark, data_dir), "TimeGenerated", lookback, as_of)
    op = F.lower("OperationNameValue")
    picked = rows.filter((F.col("ActivityStatusValue") == "Success") & (op.endswith("/write") | op.endswith("/delete")))
    return picked.groupBy(F.upper("ResourceProviderValue").alias("provider"),
                          F.to_date("TimeGenerated").alias("day")).agg(F.count(F.lit(1)).alias("changes"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what
# the reports return; the tests compare the Spark jobs with them.

ACTIVITY_TREND_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM activity_log)
SELECT to_timestamp(floor(epoch(TimeGenerated) / 3600) * 3600) AS bin, ActivityStatusValue, count(*) AS operations
FROM activity_log, bound
WHERE TimeGenerated > bound.m - INTERVAL 7 DAY AND TimeGenerated <= bound.m
GROUP BY 1, 2
"""

CHANGE_VOLUME_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM activity_log)
SELECT upper(ResourceProviderValue) AS provider, CAST(TimeGenerated AS DATE) AS day, count(*) AS changes
FROM activity_log, bound
WHERE TimeGenerated > bound.m - INTERVAL 30 DAY AND TimeGenerated <= bound.m
  AND ActivityStatusValue = 'Success'
  AND (lower(OperationNameValue) LIKE '%/write' OR lower(OperationNameValue) LIKE '%/delete')
GROUP BY 1, 2
"""

ACTIVITY_COUNTS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM activity_log)
SELECT min(OperationNameValue) AS operation, count(*) AS operations
FROM activity_log, bound
WHERE TimeGenerated > bound.m - INTERVAL 24 HOUR AND TimeGenerated <= bound.m
GROUP BY lower(OperationNameValue)
ORDER BY operations DESC, lower(OperationNameValue) ASC NULLS FIRST
LIMIT 10
"""

ACTIVITY_BY_CALLER_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM activity_log)
SELECT Caller, ActivityStatusValue, count(*) AS operations,
       count(DISTINCT CASE WHEN CallerIpAddress <> '' THEN CallerIpAddress END) AS addresses
FROM activity_log, bound
WHERE TimeGenerated > bound.m - INTERVAL 24 HOUR AND TimeGenerated <= bound.m
GROUP BY 1, 2
"""

AFTER_HOURS_ADMIN_SQL = """
SELECT TimeGenerated, CorrelationId, OperationNameValue, InitiatedBy.user.userPrincipalName AS initiated_by,
       ActivityStatusValue, hour(TimeGenerated) AS hour, dayofweek(TimeGenerated) AS day_of_week
FROM activity_log
WHERE Category = 'Audit' AND OperationNameValue IN ('Add member to role', 'Reset user password', 'Delete user')
  AND (hour(TimeGenerated) < 8 OR hour(TimeGenerated) > 18 OR dayofweek(TimeGenerated) IN (0, 6))
"""

ROLE_CHANGES_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM activity_log)
SELECT TimeGenerated, CorrelationId, Caller, OperationNameValue, ActivityStatusValue, ResourceGroup
FROM activity_log, bound
WHERE TimeGenerated > bound.m - INTERVAL 7 DAY AND TimeGenerated <= bound.m
  AND contains(lower(OperationNameValue), 'roleassignments')
"""

RESOURCE_DELETIONS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM activity_log)
SELECT TimeGenerated, CorrelationId, Caller, OperationNameValue, ResourceGroup, Resource
FROM activity_log, bound
WHERE TimeGenerated > bound.m - INTERVAL 7 DAY AND TimeGenerated <= bound.m
  AND ActivityStatusValue = 'Success' AND ends_with(lower(OperationNameValue), '/delete')
"""

PRIVILEGED_OPERATIONS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM activity_log)
SELECT TimeGenerated, CorrelationId, Caller, OperationNameValue, ResourceGroup, Resource
FROM activity_log, bound
WHERE TimeGenerated > bound.m - INTERVAL 7 DAY AND TimeGenerated <= bound.m
  AND ActivityStatusValue = 'Success'
  AND lower(OperationNameValue) IN ('microsoft.authorization/roleassignments/write',
                                    'microsoft.keyvault/vaults/secrets/write',
                                    'microsoft.compute/virtualmachines/delete')
"""

FAILED_OPERATIONS_SQL = """
WITH bound AS (SELECT max(TimeGenerated) AS m FROM activity_log)
SELECT TimeGenerated, CorrelationId, Caller, OperationNameValue, ResourceGroup, Resource
FROM activity_log, bound
WHERE TimeGenerated > bound.m - INTERVAL 24 HOUR AND TimeGenerated <= bound.m AND ActivityStatusValue = 'Failure'
ORDER BY TimeGenerated DESC, CorrelationId ASC NULLS FIRST
LIMIT 20
"""
