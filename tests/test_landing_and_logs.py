"""Lifecycle rules and access-log parsing on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from skyfold.plans.landing import lifecycle_actions
from skyfold.plans.weblogs import access_log_report, parse_access_lines


def test_strongest_lifecycle_action_wins(spark):
    as_of = dt.datetime(2024, 12, 31)
    files = [("landing/a.csv", 10), ("landing/b.csv", 31), ("landing/c.csv", 91), ("landing/d.csv", 400),
             ("tmp/e.csv", 8), ("tmp/f.csv", 7), ("other/g.csv", 999)]
    df = spark.createDataFrame([(f, as_of - dt.timedelta(days=d)) for f, d in files], "source_file string, landed_at timestamp")
    got = {r["source_file"]: r["action"] for r in lifecycle_actions(df, as_of).collect()}
    assert got == {"landing/a.csv": "none", "landing/b.csv": "cool", "landing/c.csv": "archive",
                   "landing/d.csv": "delete", "tmp/e.csv": "temp_cleanup", "tmp/f.csv": "none",
                   "other/g.csv": "none"}


def test_access_log_parse_and_report(spark):
    # Made-up access-log lines, one malformed.
    lines = [
        '10.0.0.1 - - [02/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 512',
        '10.0.0.1 - - [02/Jan/2024:10:00:01 +0000] "GET /missing HTTP/1.1" 404 -',
        '10.0.0.2 - - [02/Jan/2024:11:00:00 +0100] "POST /b HTTP/1.1" 500 10',
        'garbage line',
    ]
    parsed = parse_access_lines(spark.createDataFrame([(x,) for x in lines], "value string"))
    rows = {r["line"]: r for r in parsed.collect()}
    assert rows[lines[2]]["time"] == dt.datetime(2024, 1, 2, 10)
    assert rows[lines[1]]["bytes"] is None and rows[lines[0]]["bytes"] == 512
    assert rows["garbage line"]["client"] is None
    report = access_log_report(parsed).collect()
    assert [(r["client"], r["requests"]) for r in report if r["section"] == "top_client"] == [
        ("10.0.0.1", 2), ("10.0.0.2", 1)]
    assert [r["path"] for r in report if r["section"] == "not_found"] == ["/missing"]
