"""Distributed operators against brute-force Python over small, odd inputs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyfold.operators.joins import star_join
from skyfold.operators.windows import first_k, in_ranges, leaderboard, positions, prefix_max, previous_in_order, rank_desc
from skyfold.plans.network import sliding_rate_limit


def _skewed_rows(n_hot: int = 400, n_cold: int = 40):
    """One group holds most rows; repeated order values and a null group are included."""
    rng = random.Random(7)
    rows = [("hot", rng.randint(0, 50), i) for i in range(n_hot)]
    rows += [(f"g{i % 7}", rng.randint(0, 5), n_hot + i) for i in range(n_cold)]
    rows += [(None, 3, 10_000), (None, 1, 10_001)]
    return rows


def test_positions_are_exact_per_group(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    got = {r["id"]: r["position"] for r in positions(df.withColumn("o", df.v * 100000 + df.id), ["g"], "o").collect()}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: r[1] * 100000 + r[2])
        assert [got[r[2]] for r in ordered] == list(range(len(ordered)))


def test_previous_in_order_matches_lag(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(3)
    got = {r["id"]: r["previous_id"] for r in previous_in_order(df, ["g"], ["v", "id"], ["id"]).collect()}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        assert [got[r[2]] for r in ordered] == [None] + [r[2] for r in ordered[:-1]]


def test_prefix_max_excludes_equal_sequence(spark):
    rows = [("p", s, v) for s, v in [(1, 5), (2, 3), (2, 9), (3, 1), (70000, 2), (70001, 4)]] + [("q", 1, 7)]
    df = spark.createDataFrame(rows, "k string, s long, v int")
    got = sorted((r["k"], r["s"], r["v"], r["m"]) for r in prefix_max(df, "k", "s", "v", "m", chunk=4).collect())
    want = sorted((k, s, v, max([v2 for k2, s2, v2 in rows if k2 == k and s2 < s], default=None))
                  for k, s, v in rows)
    assert got == want


def test_first_k_keeps_smallest_values(spark):
    rows = _skewed_rows()
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = {r["g"]: r["ids"] for r in first_k(df, ["g"], "id", 3, "ids").collect()}
    for g in {r[0] for r in rows}:
        assert got[g] == sorted(r[2] for r in rows if r[0] == g)[:3]


def test_sliding_rate_limit_against_brute_force(spark):
    base = dt.datetime(2024, 1, 1)
    rng = random.Random(3)
    # One busy address, a quiet one, simultaneous requests and a null address.
    times = [("a", base + dt.timedelta(seconds=rng.randint(0, 300))) for _ in range(300)]
    times += [("b", base + dt.timedelta(seconds=s)) for s in (0, 59, 60, 61, 119, 120)]
    times += [("a", base + dt.timedelta(seconds=100))] * 3 + [(None, base)]
    rows = [(f"r{i}", ip, t) for i, (ip, t) in enumerate(times)]
    df = spark.createDataFrame(rows, "id string, ip string, t timestamp")
    got = {r["id"]: (r["n"], r["allowed"], r["remaining"], r["reset_at"])
           for r in sliding_rate_limit(df, "ip", "t", limit=20, window_seconds=60).collect()}
    assert "r" + str(len(rows) - 1) not in got
    for rid, ip, t in rows:
        if ip is None:
            continue
        seen = [t2 for _, ip2, t2 in rows if ip2 == ip and t - dt.timedelta(seconds=60) < t2 < t]
        reset = (min(seen) if seen else t) + dt.timedelta(seconds=60)
        assert got[rid] == (len(seen), len(seen) < 20, max(0, 20 - len(seen) - 1), reset)


def test_rank_desc_matches_sql_rank(spark):
    rows = [(f"u{i}", s) for i, s in enumerate([5, 3, 5, 1, 9, 3, 3, 0, 9, 2])]
    df = spark.createDataFrame(rows, "u string, s long").repartition(4)
    got = {r["u"]: r["rank"] for r in rank_desc(df, "s").collect()}
    assert got == {u: 1 + sum(1 for _, s2 in rows if s2 > s) for u, s in rows}


def test_user_sessions_merge_across_partitions(spark):
    from skyfold.plans.monitoring import user_sessions
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    # A hot user with gaps around the 30-minute edge, a quiet user and a null user.
    offsets = sorted(rng.choice([0, 10, 29, 30, 31, 45]) * 60 for _ in range(300))
    times, t = [], 0
    for o in offsets:
        t += o // 10
        times.append(t)
    times += [times[5] + 1800, times[5] + 1800]
    rows = [(f"r{i}", "hot", base + dt.timedelta(seconds=s), i % 7 != 0) for i, s in enumerate(times)]
    rows += [("q1", "quiet", base, True), ("q2", "quiet", base + dt.timedelta(minutes=30), False),
             ("q3", "quiet", base + dt.timedelta(minutes=60, microseconds=1), True), ("z", None, base, True)]
    df = spark.createDataFrame(rows, "id string, user_Id string, timestamp timestamp, success boolean").repartition(6)
    got = sorted(tuple(r) for r in user_sessions(df).collect())
    want = []
    for user in ("hot", "quiet"):
        ts = sorted((r[2], r[3]) for r in rows if r[1] == user)
        cur = None
        for t, ok in ts:
            if cur is None or t - cur[2] > dt.timedelta(minutes=30):
                if cur:
                    want.append(tuple(cur))
                cur = [user, t, t, 0, 0]
            cur[2] = t
            cur[3] += 1
            cur[4] += 0 if ok else 1
        want.append(tuple(cur))
    assert got == sorted(want)


def test_order_statistics_match_percentile_disc(spark):
    from pyspark.sql import functions as F

    from skyfold.functions.stats import pctl
    from skyfold.operators.windows import order_statistics
    rng = random.Random(5)
    rows = [(g, None if rng.random() < 0.1 else float(rng.randint(0, 40)))
            for g in ["hot"] * 500 + [f"g{i}" for i in range(60) for _ in range(rng.randint(1, 25))]]
    rows += [("all_null", None), (None, 4.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    fr = {"p50": 0.5, "p95": 0.95, "p99": 0.99, "p10": 0.1}
    got = {r["g"]: tuple(r[k] for k in fr) for r in order_statistics(df, ["g"], "x", fr).collect()}
    want = {r["g"]: tuple(r[k] for k in fr) for r in df.groupBy("g").agg(
        *[pctl("x", p).alias(k) for k, p in fr.items()]).filter(F.col("p50").isNotNull()).collect()}
    assert got == want


def test_inherited_assignments_walk_the_scope_tree(spark):
    from skyfold.operators.joins import inherited_assignments
    # Made-up scope tree: root > mg > sub > rg > vm, plus an orphan whose parent is unknown.
    scopes = [("/root", None), ("/MG", "/root"), ("/mg/sub", "/mg"), ("/mg/sub/rg", "/mg/sub"),
              ("/mg/sub/rg/vm", "/mg/sub/rg"), ("/orphan", "/missing")]
    grants = [("/root", "Reader"), ("/mg/sub", "Owner")]
    got = sorted((r["scope"], r["role"], r["distance"]) for r in inherited_assignments(
        spark.createDataFrame(scopes, "id string, parent_id string"),
        spark.createDataFrame(grants, "scope string, role string")).collect())
    assert got == sorted([("/root", "Reader", 0), ("/mg", "Reader", 1), ("/mg/sub", "Reader", 2),
                          ("/mg/sub/rg", "Reader", 3), ("/mg/sub/rg/vm", "Reader", 4), ("/mg/sub", "Owner", 0),
                          ("/mg/sub/rg", "Owner", 1), ("/mg/sub/rg/vm", "Owner", 2)])


def test_split_valid_names_failed_rules(spark):
    from pyspark.sql import functions as F

    from skyfold.operators.relational import split_valid
    df = spark.createDataFrame([(1, 5.0), (2, -1.0), (None, None)], "id int, amount double")
    ok, bad = split_valid(df, {"has_id": F.col("id").isNotNull(), "positive": F.col("amount") > 0})
    assert [r["id"] for r in ok.collect()] == [1]
    assert sorted(((r["id"], tuple(r["failed_rules"])) for r in bad.collect()), key=str) == sorted(
        [(2, ("positive",)), (None, ("has_id", "positive"))], key=str)


@pytest.fixture
def separate_ranges(spark):
    """Small ranges stay apart, as those of a large table do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranges_follow_the_values(spark, separate_ranges):
    # Made-up scores with a long tail, most on one board, and names with one common beginning.
    rng = random.Random(2)
    rows = [("all" if i % 10 else "few", 10 ** rng.uniform(0, 9), f"customer-{i:07d}") for i in range(20_000)]
    df = spark.createDataFrame(rows, "board string, score double, name string").repartition(5)
    for order in ("score", "name"):
        sizes = [r["count"] for r in in_ranges(df, ["board"], order).groupBy("_range").count().collect()]
        assert len(sizes) == 8 and max(sizes) < 2 * len(rows) / 8


def test_leaderboard_places_on_long_tailed_scores(spark, separate_ranges):
    rng = random.Random(8)
    rows = [("b", m, t, float(round(10 ** rng.uniform(0, 3)))) for m in range(900) for t in range(rng.randint(1, 3))]
    got = {r["m"]: (r["s"], r["position"]) for r in leaderboard(spark.createDataFrame(rows, "b string, m long, t int, s double"), "b", "m", "s", ["t"]).collect()}
    latest = {m: s for _, m, _, s in rows}
    order = sorted(latest, key=lambda m: (latest[m], str(m)), reverse=True)
    assert got == {m: (latest[m], i + 1) for i, m in enumerate(order)}


def test_star_join_keeps_and_spreads_rows_without_a_key(spark):
    fact = spark.createDataFrame([(None, i) for i in range(400)] + [(1, -1), (9, -2)], "k int, v int")
    dim = spark.createDataFrame([(1, "one"), (None, "none")], "id int, label string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = star_join(fact, [(dim, "k", "id")]).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert {r["v"]: r["label"] for r in joined} == {i: None for i in range(400)} | {-1: "one", -2: None}
    assert len({r["task"] for r in joined if r["k"] is None}) > 4


def test_positions_across_many_ranges(spark, separate_ranges):
    rng = random.Random(9)
    base = dt.datetime(2024, 1, 1)
    rows = [("hot" if i % 3 else f"g{i % 5}", base + dt.timedelta(seconds=rng.randint(0, 40)),
             rng.choice(["a", "ab", "b", "zz", "é", None]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, t timestamp, s string, id int").repartition(4)
    by_time = {r["id"]: r["p"] for r in positions(df.withColumn("o", F.struct("t", "id")), ["g"], "o", "p").collect()}
    by_text = {r["id"]: r["p"] for r in positions(df.withColumn("o", F.struct("s", "id")), ["g"], "o", "p").collect()}
    for g in {r[0] for r in rows}:
        grp = [r for r in rows if r[0] == g]
        assert [by_time[r[3]] for r in sorted(grp, key=lambda r: (r[1], r[3]))] == list(range(len(grp)))
        text_order = sorted(grp, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[3]))
        assert [by_text[r[3]] for r in text_order] == list(range(len(grp)))
