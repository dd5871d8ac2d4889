"""Delays, set-aside records and samples against plain Python, and the replacement of single partitions."""

from __future__ import annotations

from collections import Counter

from helpers import rows, same_rows
from kegstack.plans import listings
from kegstack.session import fresh_dir, fresh_namespace
from kegstack.sinks import tables


def test_set_aside_records_per_run_and_reason(spark, sf0001):
    landed = Counter(r.run_id for r in listings.landed_records(spark, sf0001).select("run_id").collect())
    counts = Counter((r.run_id, reason) for r in listings.quarantine_records(spark, sf0001).collect() for reason in r.reasons)
    got = listings.quarantine_summary(spark, sf0001).select("run_id", "reason", "records", "landed")
    assert counts and same_rows(rows(got), [(*k, n, landed[k[0]]) for k, n in counts.items()])


def test_samples_hold_rows_of_every_type(spark, sf0001):
    clean = listings.silver_rows(spark, sf0001).select("id", "brewery_type", "name", "country")
    there = Counter(map(tuple, clean.collect()))
    sizes = Counter(r[1] for r in there.elements())
    got = Counter(map(tuple, listings.sample_per_type(spark, sf0001, k=5).collect()))
    assert got <= there and Counter(r[1] for r in got.elements()) == {t: min(n, 5) for t, n in sizes.items()}
    assert got == Counter(map(tuple, listings.sample_per_type(spark, sf0001, k=5).collect()))
    assert got != Counter(map(tuple, listings.sample_per_type(spark, sf0001, k=5, seed=8).collect()))


def test_only_partitions_with_new_rows_are_replaced(spark):
    root, namespace = fresh_dir(spark, "partitions"), fresh_namespace("partitions")
    tables.ensure_namespace(spark, namespace, f"{root}/catalog")
    name = f"{namespace}.listings"
    first = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id long, country string")
    tables.ensure_table(spark, name, first.schema, f"{root}/listings", partition_by=["country"])
    assert tables.publish(spark, first, name)
    assert tables.publish(spark, spark.createDataFrame([(5, "a"), (6, "c")], "id long, country string"), name)
    assert same_rows(rows(tables.read_table(spark, name)), [(5, "a"), (3, "b"), (4, None), (6, "c")])
    assert not tables.publish(spark, first.limit(0), name)
    assert tables.read_table(spark, name).count() == 4
