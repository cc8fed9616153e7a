"""Jobs that change stored tables and files, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyfold.operators.tables import update_stored
from skyfold.plans.customers import run_prune_customer_exports
from skyfold.plans.quality import QualityGateFailed, run_orders_source_checks
from skyfold.plans.warehouse import key_skew, order_documents, run_create_order_documents, star_sales
from skyfold.sources.files import file_inventory, sync_files, write_files
from skyfold.streaming.clicks import click_totals, start_click_counts


def contents(folder):
    found = {}
    for at, _, names in os.walk(folder):
        for name in names:
            if not name.startswith((".", "_")):
                with open(os.path.join(at, name), "rb") as f:
                    found[os.path.relpath(os.path.join(at, name), folder)] = f.read()
    return found


# ---------------------------------------------------------------- stored tables

def test_only_folders_with_old_exports_are_rewritten(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    exports = [(f"c{i}", day + dt.timedelta(days=n * 3)) for i in range(40) for n in range(9 if i == 7 else 5)]
    columns = [F.lit("x").alias(c) for c in ("name", "email", "segment", "signup_date", "country")]
    table = spark.createDataFrame(exports * 2, "customer_id string, snapshot_date date")
    table.select("customer_id", *columns, "snapshot_date").write.parquet(f"{tmp_path}/customer_snapshots.parquet")
    marks = run_prune_customer_exports(spark, str(tmp_path), keep=9, out_dir=f"{tmp_path}/all", folders=6)
    assert {r["action"] for r in marks.collect()} == {"keep"}
    pruned = run_prune_customer_exports(spark, str(tmp_path), keep=5, out_dir=f"{tmp_path}/five", folders=6).collect()
    deleted = {(r["customer_id"], r["snapshot_date"]) for r in pruned if r["action"] == "delete"}
    assert deleted == {("c7", day + dt.timedelta(days=n * 3)) for n in range(4)}
    left = spark.read.parquet(f"{tmp_path}/five/exports").select("customer_id", "snapshot_date").collect()
    assert sorted(map(tuple, left)) == sorted(set(exports) - deleted)
    with pytest.raises(ValueError):
        run_prune_customer_exports(spark, str(tmp_path), keep=0)


def test_an_update_leaves_other_folders_alone(spark, tmp_path):
    path = f"{tmp_path}/orders"
    spark.range(60).selectExpr("id", "id % 4 AS folder", "'open' AS status").write.partitionBy("folder").parquet(path)
    before = contents(path)
    assert update_stored(spark, path, "folder", F.col("id").isin(5, 9), status=F.lit("closed")) == 1
    after = contents(path)
    untouched = {name for name in before if not name.startswith("folder=1/")}
    assert len(untouched) >= 3 and untouched < set(after)
    assert all(after[name] == before[name] for name in untouched)
    assert {r["id"]: r["status"] for r in spark.read.parquet(path).collect()} == {i: "closed" if i in (5, 9) else "open" for i in range(60)}
    assert update_stored(spark, path, "folder", F.col("id") > 99, status=F.lit("closed")) == 0


# ---------------------------------------------------------------- source checks

BROKEN = {
    "columns_match": lambda feed: feed.withColumn("extra", F.lit(1)),
    "order_date_shape": lambda feed: feed.withColumn("order_date", F.lit("2024-1-15")),
    "amount_mean": lambda feed: feed.withColumn("amount", F.lit("9.99")),
    "customer_known": lambda feed: feed.withColumn("customer_id", F.lit("c1 ")),
    "fresh": lambda feed: feed.withColumn("landed_at", F.lit(dt.datetime(2024, 4, 2))),
}


@pytest.mark.parametrize("broken", [None, *BROKEN])
def test_a_failed_source_check_keeps_the_next_job_from_starting(spark, tmp_path, broken):
    feed = spark.createDataFrame([("ORD-1", "c1", "Widget A", "10.00", "1", "2024-03-31", "pending", "us-east", "f.csv", dt.datetime(2024, 3, 31, 5)),
                                  ("ORD-2", None, "Widget A", None, "1", None, "pending", "us-east", "f.csv", dt.datetime(2024, 1, 1))],
                                 "order_id string, customer_id string, product string, amount string, quantity string, order_date string, "
                                 "status string, region string, source_file string, landed_at timestamp")
    BROKEN.get(broken, lambda f: f)(feed).write.parquet(f"{tmp_path}/order_feed.parquet")
    spark.createDataFrame([("c1",)], "customer_id string").write.parquet(f"{tmp_path}/customer_snapshots.parquet")
    started = []
    run = lambda job=None: run_orders_source_checks(spark, str(tmp_path), out_dir=f"{tmp_path}/out", next_job=job)
    if broken:
        with pytest.raises(QualityGateFailed, match=broken):
            run(lambda: started.append(1))
    else:
        run(lambda: started.append(1))
    assert len(started) == (0 if broken else 1)
    assert [r["name"] for r in run().filter("NOT passed").collect()] == ([broken] if broken else [])


# ---------------------------------------------------------------- click counts

def test_a_click_sent_again_after_a_restart_does_not_count(spark, tmp_path):
    events = f"{tmp_path}/events.parquet"

    def arrive(*rows):
        spark.createDataFrame(rows, "event_id long, ts timestamp, event_type string, props string").write.mode("append").parquet(events)
        start_click_counts(spark, str(tmp_path), f"{tmp_path}/out")

    pages = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "page_id long, url string")
    totals = lambda: {r["page_id"]: r["clicks"] for r in click_totals(spark, pages, f"{tmp_path}/out").collect()}
    click = lambda i, props, kind="click": (i, None, kind, props)
    arrive(click(1, '{"k": 1}'), click(1, '{"k": 1}'), click(2, '{"k": "1"}'), click(3, '{"k": 2}', "view"), click(4, None), click(5, '{"k": 1'))
    assert totals() == {1: 2, 2: 0, 3: 0}
    arrive(click(1, '{"k": 1}'), click(6, '{"k": 2}'), click(7, '{"k": 99}'), click(8, '{"j": 1}'), click(9, '{"k": 2}', "Click"))
    assert totals() == {1: 2, 2: 1, 3: 0}


# ---------------------------------------------------------------- files

def test_a_second_sync_copies_nothing(spark, tmp_path):
    source, store = f"{tmp_path}/source", f"{tmp_path}/store"
    texts = {"a.html": "é" * 10, "sub/b.txt": "", "c.bin": "x\r\n", "d.html": "same"}
    sizes = write_files(spark.createDataFrame(list(texts.items()), "name string, content string"), source)
    assert {r["name"]: r["size"] for r in sizes.collect()} == {n: len(t.encode()) for n, t in texts.items()}
    write_files(spark.createDataFrame([("d.html", "SAME"), ("c.bin", "x"), ("old.txt", "stays")], "name string, content string"), store)
    first = {r["name"]: r for r in sync_files(spark, source, store, f"{tmp_path}/report").collect()}
    assert {n: r["action"] for n, r in first.items()} == {"a.html": "new", "sub/b.txt": "new", "c.bin": "changed", "d.html": "unchanged"}
    assert first["a.html"]["size"] == 20 and first["a.html"]["md5"] == hashlib.md5(texts["a.html"].encode()).hexdigest()
    assert (first["sub/b.txt"]["content_type"], first["c.bin"]["content_type"]) == ("text/plain", "application/octet-stream")
    assert contents(store) == {n: t.encode() for n, t in texts.items()} | {"d.html": b"SAME", "old.txt": b"stays"}
    assert {r["action"]: r["count"] for r in spark.read.json(f"{tmp_path}/report").collect()} == {"new": 2, "changed": 1, "unchanged": 1}
    changed = {f: os.stat(f"{store}/{f}").st_mtime_ns for f in texts}
    assert {r["action"] for r in sync_files(spark, source, store).collect()} == {"unchanged"}
    assert changed == {f: os.stat(f"{store}/{f}").st_mtime_ns for f in texts}
    assert file_inventory(spark, store).count() == 5


# ---------------------------------------------------------------- warehouse

def test_star_report_keeps_orphans_and_null_keys(spark):
    line = spark.createDataFrame([(1, 1, 10.0, 0.5, 1.0), (1, 1, 10.0, 0.5, 1.0), (1, 9, 4.0, 0.0, None), (8, None, 2.0, 0.0, 3.0),
                                  (None, 1, 1.0, 0.0, 1.0), (2, 2, None, 0.1, None)],
                                 "l_orderkey long, l_partkey long, l_extendedprice double, l_discount double, l_quantity double")
    orders = spark.createDataFrame([(1, 5, dt.datetime(2020, 1, 1)), (2, None, None)], "o_orderkey long, o_custkey long, o_orderdate timestamp")
    part = spark.createDataFrame([(1, "A"), (2, None)], "p_partkey long, p_type string")
    customer = spark.createDataFrame([(5, 3)], "c_custkey long, c_nationkey int")
    nation, region = spark.createDataFrame([(3, 7)], "n_nationkey int, n_regionkey int"), spark.createDataFrame([(7, "R")], "r_regionkey int, r_name string")
    report = {tuple(r)[:3]: tuple(r)[3:] for r in star_sales(line, orders, part, customer, nation, region).collect()}
    assert report == {(2020, "A", "R"): (10.0, 2.0, 1), (2020, None, "R"): (4.0, None, 1), (None, None, None): (2.0, 3.0, 2), (None, "A", None): (1.0, 1.0, 0)}


def test_order_documents_equal_plain_python(spark, sf0001, tmp_path):
    tables = {t: [r.asDict() for r in spark.read.parquet(f"{sf0001}/{t}.parquet").collect()] for t in ("orders", "lineitem", "part")}
    # Some orders lose their customer or items, some parts their price, and some items come twice.
    lines = [x for x in tables["lineitem"] if x["l_orderkey"] % 7] + tables["lineitem"][:50]
    orders = [o | {"o_custkey": None if o["o_orderkey"] % 11 == 0 else o["o_custkey"]} for o in tables["orders"]]
    parts = [p | {"p_retailprice": None if p["p_partkey"] % 5 == 0 else p["p_retailprice"]} for p in tables["part"] if p["p_partkey"] % 13]
    for name, rows in (("orders", orders), ("lineitem", lines), ("part", parts)):
        spark.createDataFrame(rows, spark.read.parquet(f"{sf0001}/{name}.parquet").schema).write.parquet(f"{tmp_path}/{name}.parquet")
    by_order, by_part = defaultdict(list), {p["p_partkey"]: p for p in parts}
    for x in lines:
        by_order[x["l_orderkey"]].append((x["l_linenumber"], x["l_partkey"], x["l_quantity"]))
    expected = {}
    for o in orders:
        if o["o_custkey"] is not None and o["o_orderkey"] in by_order:
            items = [(p, by_part.get(p, {}).get("p_name"), by_part.get(p, {}).get("p_retailprice"), q) for _, p, q in sorted(by_order[o["o_orderkey"]])]
            expected[o["o_orderkey"]] = (o["o_custkey"], items, pytest.approx(sum((i[2] or 0) * i[3] for i in items), abs=0.006))
    got = run_create_order_documents(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert {r["order_id"]: (r["customer_id"], [tuple(i) for i in r["items"]], r["total"]) for r in got} == expected
    rejected = spark.read.parquet(f"{tmp_path}/out").filter("outcome = 'rejected'").groupBy("reason").count().collect()
    assert {r["reason"] for r in rejected} == {"no customer", "no items"}
    assert sum(r["count"] for r in rejected) + len(expected) == len(orders)


def test_key_skew_of_an_empty_table_names_every_candidate(spark):
    rows = spark.createDataFrame([], "a string, b int")
    skew = key_skew(rows, {"a": F.col("a"), "b": F.col("b")})
    assert sorted(map(tuple, skew.collect())) == [("a", 0, 0, 0, 0.0), ("b", 0, 0, 0, 0.0)]
