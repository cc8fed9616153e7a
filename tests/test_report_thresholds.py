"""Look-back reports on made-up rows on both sides of each limit; the expected rows are written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from skyfold.plans.signins import run_incident_triage
from skyfold.plans.telemetry import (run_dependency_failures, run_dependency_latency, run_failed_requests, run_low_disk, run_pod_restarts,
                                     run_slow_paths, run_slow_requests)

NOW = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)
AGO = {m: NOW - dt.timedelta(minutes=m) for m in range(0, 3000, 5)}


@pytest.fixture(scope="module")
def folder(spark, sf0001, tmp_path_factory):
    """The four tables; columns not given are null."""
    out = tmp_path_factory.mktemp("reports")

    def table(name, columns, rows):
        schema = spark.read.parquet(f"{sf0001}/{name}.parquet").schema
        spark.createDataFrame([dict(zip(columns, r)) for r in rows], schema).write.parquet(f"{out}/{name}.parquet")

    table("app_requests", ["id", "timestamp", "name", "duration", "success", "resultCode"], [
        ("now", AGO[0], "GET /a", 2000.0, True, "200"), ("slow", AGO[5], "GET /a", 2000.5, True, "200"),
        ("failed", AGO[55], "GET /b", 1000.0, False, "500"), ("old", AGO[60], "GET /b", 9000.0, False, "500"),
        ("mild", AGO[10], "GET /b", 1000.5, True, "200"), ("unknown", AGO[10], "GET /c", None, None, "200")])
    calls = [(f"d{i}", AGO[5], "db", "query", "SQL", float(i + 1), i > 0) for i in range(11)]
    calls += [(f"e{i}", AGO[5], "cache", "get", "Redis", 1.0, True) for i in range(10)] + [("f", AGO[65], "cache", "get", "Redis", 7.0, False)]
    table("app_dependencies", ["id", "timestamp", "target", "name", "type", "duration", "success"], calls)
    disk = lambda at, host, volume, value: (at, host, "LogicalDisk", "% Free Space", volume, value)
    pod = lambda at, name, value: (at, "node", "K8SContainer", "restartCount", name, value)
    table("perf_samples", ["TimeGenerated", "Computer", "ObjectName", "CounterName", "InstanceName", "CounterValue"], [
        disk(AGO[0], "web", "C:", 10.0), disk(AGO[5], "WEB", "C:", 29.9), disk(AGO[5], "web", "D:", 20.0), disk(AGO[5], "web", "_Total", 1.0),
        disk(AGO[60], "web", "D:", 1.0), disk(AGO[5], "db", "C:", None), pod(AGO[5], "shop/cart/app", 2.0), pod(AGO[10], "shop/cart/app", 1.0),
        pod(AGO[5], "shop/cart/proxy", 0.0), pod(AGO[60], "shop/pay/app", 4.0)])
    # Made-up sign-ins: bursts of failures from four addresses, and one user in two countries within the hour.
    bursts = [("10.0.0.1", 50, 5), ("10.0.0.2", 20, 30), ("10.0.0.3", 11, 60), ("10.0.0.4", 10, 90), ("10.0.0.5", 60, 2000)]
    failures = [(f"{ip}-{i}", AGO[m], f"user{i}", ip, "DE", "50126") for ip, n, m in bursts for i in range(n)]
    travel = [("t1", AGO[200], "ann", "10.1.0.1", "DE", "0"), ("t2", AGO[145], "ann", "10.1.0.2", "US", "0"),
              ("t3", AGO[200], "bob", "10.1.0.1", "DE", "0"), ("t4", AGO[140], "bob", "10.1.0.2", "US", "0")]
    table("signins", ["Id", "TimeGenerated", "UserPrincipalName", "IPAddress", "Location", "ResultType"], [*failures, *travel, ("last", NOW, "eve", None, None, "0")])
    return str(out)


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


def test_failed_requests_of_the_last_hour(spark, folder):
    assert rows(run_failed_requests(spark, folder), "id", "resultCode") == [("failed", "500")]


def test_slow_requests_take_over_two_seconds(spark, folder):
    assert rows(run_slow_requests(spark, folder), "id", "duration") == [("slow", 2000.5)]


def test_slow_paths_count_requests_over_a_second(spark, folder):
    found = rows(run_slow_paths(spark, folder), "name", "requests", "avg_duration", "p95", "p99")
    assert found == [("GET /a", 2, 2000.25, 2000.5, 2000.5), ("GET /b", 1, 1000.5, 1000.5, 1000.5)]


def test_dependencies_need_more_than_ten_calls(spark, folder):
    found = rows(run_dependency_latency(spark, folder), "target", "name", "type", "calls", "avg_duration", "p95_duration", "failure_percent")
    assert found == [("db", "query", "SQL", 11, 6.0, 11.0, pytest.approx(100 / 11))]
    assert rows(run_dependency_failures(spark, folder), "target", "type", "failures", "avg_duration") == [("db", "SQL", 1, 1.0)]


def test_volumes_under_a_fifth_free(spark, folder):
    assert rows(run_low_disk(spark, folder), "computer", "InstanceName", "avg_free") == [("web", "C:", 19.95)]


def test_containers_that_restarted(spark, folder):
    assert rows(run_pod_restarts(spark, folder), "namespace", "pod", "container", "restarts") == [("shop", "cart", "app", 3.0)]


def test_open_incidents_come_by_severity(spark, folder):
    found = rows(run_incident_triage(spark, folder), "severity", "primary_entity", "entity_type", "failures", "incidents_like_this")
    assert found == [("High", "10.0.0.1", "ip", 50, 1), ("Medium", "10.0.0.2", "ip", 20, 2), ("Medium", "ann", "account", 0, 2),
                     ("Low", "10.0.0.3", "ip", 11, 1)]
