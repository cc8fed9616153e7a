"""Queries whose result is approximate or sampled: checked against exact values and the sampling rule."""

from __future__ import annotations

import math
import os

import pandas as pd

from skyfold.plans import telemetry
from skyfold.plans.monitoring import run_sample_traces


def test_sample_traces_keeps_whole_operations_and_failures(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    reqs = pd.read_parquet(os.path.join(data, "app_requests.parquet"), columns=["id", "operation_id", "success"])
    kept = pd.DataFrame([r.asDict() for r in run_sample_traces(spark, data).select("id", "operation_id").collect()])
    assert kept["id"].is_unique and set(kept["id"]) <= set(reqs["id"])
    kept_ops = set(kept["operation_id"])
    # Whole operations: every request of a kept operation is output.
    assert len(kept) == reqs["operation_id"].isin(kept_ops).sum()
    failed_ops = set(reqs.loc[reqs["success"].eq(False), "operation_id"])
    assert failed_ops <= kept_ops
    clean_ops = set(reqs["operation_id"]) - failed_ops
    share = len(kept_ops & clean_ops) / len(clean_ops)
    assert len(clean_ops) >= 10_000 and abs(share - 0.1) <= 0.01
    # Reruns keep the same set.
    again = {r["operation_id"] for r in run_sample_traces(spark, data).select("operation_id").distinct().collect()}
    assert again == kept_ops


def test_approx_users_close_to_exact(spark, sf001):
    got = {r["name"]: (r["requests"], r["users"]) for r in telemetry.run_approx_endpoint_users(spark, sf001).collect()}
    reqs = pd.read_parquet(os.path.join(sf001, "app_requests.parquet"), columns=["name", "user_Id"])
    exact = reqs.groupby("name").agg(requests=("name", "size"), users=("user_Id", "nunique"))
    assert set(got) == set(exact.index)
    for name, row in exact.iterrows():
        assert got[name][0] == row["requests"]
        assert abs(got[name][1] - row["users"]) <= max(2, 0.05 * row["users"])


def test_approx_percentiles_within_rank_error(spark, sf001):
    reqs = pd.read_parquet(os.path.join(sf001, "app_requests.parquet"), columns=["name", "timestamp", "duration"])
    reqs = reqs.dropna(subset=["duration"])
    reqs["day"] = reqs["timestamp"].dt.tz_convert("UTC").dt.date
    groups = {k: sorted(g["duration"]) for k, g in reqs.groupby(["name", "day"])}
    rows = telemetry.run_approx_latency_percentiles(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r["name"], r["day"])]
        n = len(values)
        for col, p in [("p50", 0.5), ("p95", 0.95), ("p99", 0.99)]:
            # The sketch is exact to within 1/10000 of the rank; allow one position either side.
            lo = values[max(0, math.ceil(p * n) - 2)]
            hi = values[min(n - 1, math.ceil(p * n))]
            assert lo <= r[col] <= hi
