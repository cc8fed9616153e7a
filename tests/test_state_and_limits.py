"""Order state, late samples, spikes and checks on both sides of their limits. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from skyfold.functions.time import since
from skyfold.operators.joins import ancestors
from skyfold.plans.lake import cluster
from skyfold.plans.monitoring import host_cpu_partials, merge_host_windows
from skyfold.plans.quality import QualityGateFailed, gate, row_count_between, run_suite
from skyfold.plans.versioned import daily_run, released_mart
from skyfold.session import one_at_a_time

T = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)


def test_a_day_run_again_gives_the_same_mart(spark, sf0001, tmp_path):
    lake, day = f"{tmp_path}/lake", dt.date(2024, 2, 15)
    rows = lambda d: sorted(map(str, daily_run(spark, sf0001, d, lake).collect()))
    first = rows(day)
    assert rows(dt.date(2024, 3, 31)) != first
    assert rows(day) == first
    with pytest.raises(QualityGateFailed):
        released_mart(spark, lake, day)
    with one_at_a_time(spark, lake), pytest.raises(RuntimeError, match="another run"):
        rows(day)
    assert rows(day) == first


def test_late_samples_count(spark):
    schema = "TimeGenerated timestamp, Computer string, ObjectName string, CounterName string, InstanceName string, CounterValue double"
    sample = lambda value: [(T, "Web", "Processor", "% Processor Time", "_Total", value)]
    later = sample(10.0)[0][0] + dt.timedelta(hours=9)
    batches = [sample(10.0) + [(later, *sample(0.0)[0][1:])], sample(40.0)]
    parts = [host_cpu_partials(spark.createDataFrame(b, schema)) for b in batches]
    got = merge_host_windows(parts[0].union(parts[1])).orderBy("window_end").collect()
    assert [(r.avg_value, r.max_value, r.min_value, r.samples) for r in got] == [(25.0, 40.0, 10.0, 2), (0.0, 0.0, 0.0, 1)]


def test_an_empty_feed_fails_the_gate(spark):
    report = run_suite(spark.createDataFrame([], "a int"), [row_count_between(1)])
    assert (report.first().passed, report.first().affected_rows) == (False, 1)
    with pytest.raises(QualityGateFailed):
        gate(report)


def test_given_times_are_utc(spark):
    rows = spark.createDataFrame([(T,)], "t timestamp")
    for as_of in ("2024-01-05T12:00:00Z", "2024-01-05T12:00:00", T, T.replace(tzinfo=None), None):
        assert since(rows, "t", "1 minute", as_of).count() == 1
    assert since(rows, "t", "1 minute", "2024-01-05T12:01:00Z").count() == 0


def test_cycles_of_scopes_end(spark):
    pairs = {(r.scope, r.ancestor) for r in ancestors(spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "id string, parent_id string")).collect()}
    assert pairs == {("a", "a"), ("a", "b"), ("b", "b"), ("b", "a"), ("c", "c"), ("c", "a"), ("c", "b")}


def test_clustered_files_are_narrow_in_both_columns(spark):
    rows = [(dt.date(2024, 1, 1) + dt.timedelta(days=d), f"p{p:02}") for d in range(64) for p in range(16)]
    parts = cluster(spark.createDataFrame(rows, "day date, product string"), "day", "product", 16).rdd.glom().collect()
    for part in filter(None, parts):
        assert len({r.day for r in part}) <= 34 and len({r["product"] for r in part}) <= 10
