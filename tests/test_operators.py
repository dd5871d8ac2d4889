"""Operators checked against brute force, exact counts, or small made-up inputs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from kegstack.operators import graph
from kegstack.operators import ingest as ingest_ops
from kegstack.plans import eventlog, ingest, listings
from kegstack.sources.tables import load


def _points():
    rnd = random.Random(3)
    pts = []
    # Made-up points: clusters, the antimeridian, near the poles, and exact repeats.
    for i in range(120):
        pts.append((f"c{i:03d}", 45.0 + rnd.uniform(-0.003, 0.003), 7.0 + rnd.uniform(-0.003, 0.003)))
    for i in range(30):
        pts.append((f"w{i:03d}", rnd.uniform(-0.001, 0.001), 179.9995 + rnd.uniform(0, 0.001) - (360 if i % 2 else 0)))
    for i in range(20):
        pts.append((f"p{i:03d}", 89.9995 + rnd.uniform(0, 0.0005), rnd.uniform(-180, 180)))
    pts += [("d1", 10.0, 10.0), ("d2", 10.0, 10.0), ("d3", 10.0, 10.0), ("far", -60.0, -100.0)]
    return [(i, la, ((lo + 180) % 360) - 180) for i, la, lo in pts]


def test_connected_components_against_union_find(spark):
    rnd = random.Random(5)
    links = [(f"n{rnd.randrange(60):02d}", f"k{rnd.randrange(45):02d}") for _ in range(70)]
    df = spark.createDataFrame(links, "node string, key string")
    got = {r["node"]: r["component"] for r in graph.connected_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in links:
        by_key.setdefault(k, []).append(n)
    for ns in by_key.values():
        for n in ns[1:]:
            parent[find(n)] = find(ns[0])
    groups = {}
    for n, _ in links:
        groups.setdefault(find(n), set()).add(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_upstream_closure_with_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("x", "d")], "source string, target string")
    got = {(r["dataset"], r["upstream"]): r["hops"] for r in graph.upstream_closure(edges).collect()}
    assert got[("d", "a")] == 3 and got[("a", "a")] == 3 and got[("d", "x")] == 1 and got[("c", "b")] == 1
    assert ("x", "x") not in got and not any(k[0] == "x" for k in got)


@pytest.mark.parametrize("policy", ["drop_worker", "drop_page", "fail"])
def test_gate_policies(spark, policy):
    reqs = spark.createDataFrame(
        [(1, 1, 0, 200, "a"), (1, 2, 1, 502, None), (1, 3, 0, 200, "c"), (1, 4, 1, 200, "d"), (1, 5, 2, None, None)],
        "run_id long, page int, worker int, status int, body string",
    )
    if policy == "fail":
        with pytest.raises(ingest_ops.IngestError):
            ingest_ops.gate(reqs, policy)
        return
    got = sorted(r["page"] for r in ingest_ops.gate(reqs, policy).collect())
    assert got == ([1, 3] if policy == "drop_worker" else [1, 3, 4])


def test_page_plan_edges(spark):
    totals = spark.createDataFrame([(1, 1, 0), (2, 1, 200), (3, 1, 201), (4, 1, 25_001)], "run_id long, attempt int, total long")
    plan = ingest_ops.page_plan(totals, workers=10)
    counts = {r["run_id"]: r["n"] for r in plan.groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {2: 1, 3: 2, 4: 126}
    assert plan.filter((F.col("page") - 1) % 10 != F.col("worker")).count() == 0


def test_bronze_single_run_fails_without_total(spark, sf001):
    with pytest.raises(ingest_ops.IngestError):
        ingest.landed_pages(spark, sf001, run_id=424242).collect()


def test_latency_quantiles_within_rank_bounds(spark, sf001):
    got = {(r["run_id"], r["worker"]): r for r in ingest.fetch_latency_quantiles(spark, sf001).collect()}
    vals = {}
    for r in load(spark, sf001, "fetch_pages").filter("elapsed_ms IS NOT NULL").collect():
        vals.setdefault((r["run_id"], r["worker"]), []).append(r["elapsed_ms"])
    for key, v in vals.items():
        v.sort()
        n = len(v)
        assert got[key]["requests"] == n
        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(v) if x == got[key][name]]
            assert any(abs(rk - q * n) <= 0.01 * n + 1 for rk in ranks)


def test_stage_median_is_lower_median(spark, sf001):
    got = {(r["log_name"], r["stage_id"]): r for r in eventlog.stage_stats(spark, sf001).collect()}
    import json

    times = {}
    for r in load(spark, sf001, "job_log_lines").collect():
        try:
            e = json.loads(r["line"])
        except ValueError:
            continue
        if e.get("Event") == "SparkListenerTaskEnd":
            ti = e["Task Info"]
            times.setdefault((r["log_name"], e["Stage ID"]), []).append(ti["Finish Time"] - ti["Launch Time"])
    assert set(got) == set(times)
    for key, v in times.items():
        v.sort()
        assert got[key]["median_ms"] == v[math.ceil(len(v) / 2) - 1] and got[key]["max_ms"] == v[-1]


def test_scd2_versions_chain(spark, sf001):
    hist = listings.listing_scd2(spark, sf001)
    assert hist.filter("current").groupBy("id").count().filter("count != 1").count() == 0
    chained = hist.alias("a").join(
        hist.alias("b"), (F.col("a.id") == F.col("b.id")) & (F.col("b.version") == F.col("a.version") + 1)
    )
    assert chained.filter(F.col("a.valid_to") != F.col("b.valid_from")).count() == 0


def test_quarantine_reasons(spark):
    from kegstack.plans.listings import quarantine_reasons
    from kegstack.schema import RAW_RECORD

    def rec(**kw):
        return tuple(kw.get(f) for f in RAW_RECORD.fieldNames())

    # Made-up raw records covering each reason.
    df = spark.createDataFrame(
        [rec(), rec(name="x"), rec(id="", longitude="", latitude="91"), rec(id="a", longitude="NaN", latitude="1"),
         rec(id="b", longitude="200", latitude="bad"), rec(id="c", longitude="1", latitude="2")],
        RAW_RECORD,
    )
    got = [r["reasons"] for r in quarantine_reasons(df).collect()]
    assert got == [["corrupt"], ["null_id"], ["blank_id", "bad_longitude", "out_of_range"], ["out_of_range"],
                   ["bad_latitude", "out_of_range"], []]


def test_classifier_beats_majority_on_held_out_rows(spark, sf001):
    from kegstack.operators.classify import fit_type_model, predict_types

    rows_ = listings.labelled(listings.silver_rows(spark, sf001)).filter("label IS NOT NULL")
    train, test = rows_.randomSplit([0.8, 0.2], seed=11)
    pred = predict_types(fit_type_model(train), test).join(test.select("id", "label"), "id")
    acc = pred.filter(F.col("predicted_type") == F.col("label")).count() / pred.count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority
