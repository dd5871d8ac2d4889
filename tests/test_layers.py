"""Layer jobs and table management: contents, atomic publishing, write layout and reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import rows, same_rows
from kegstack.operators.reports import report_set
from kegstack.plans import layers, listings
from kegstack.sinks import tables


def test_silver_table_equals_clean_rows(spark, sf001):
    got = layers.silver_refresh(spark, sf001)
    assert same_rows(rows(got), rows(listings.silver_rows(spark, sf001)))


def test_gold_reports_count_the_clean_table(spark, sf001):
    got = layers.gold_refresh(spark, sf001)
    assert same_rows(rows(got), rows(report_set(listings.silver_rows(spark, sf001))))
    per_report = {r["report"]: r["n"] for r in got.groupBy("report").agg(F.sum("count").alias("n")).collect()}
    clean_rows = listings.silver_rows(spark, sf001).count()
    assert per_report == {"type": clean_rows, "country": clean_rows}


def test_full_refresh_restart_and_entry_agree(spark, sf001):
    full = rows(layers.full_refresh(spark, sf001))
    assert same_rows(full, rows(layers.refresh_restart(spark, sf001)))
    assert same_rows(full, rows(layers.layer_entry(spark, sf001)))


def test_restart_finishes_a_refresh_stopped_anywhere(spark, sf0001):
    first, *_, last = layers.landable_runs(spark, sf0001)
    s = layers.new_settings(spark, sf0001, "stops")
    layers.refresh(spark, s, first)
    want = rows(layers.read_reports(spark, s))
    layers.refresh(spark, s, last)
    assert not same_rows(rows(layers.read_reports(spark, s)), want)
    for stop in range(1, 4):  # after landing, after cleaning, and not at all
        for layer in layers.LAYERS[:stop]:
            layers.run_layer(spark, s, layer, first)
        layers.restart(spark, s, first)
        assert same_rows(rows(layers.read_reports(spark, s)), want)
        before = [tables.table_location(spark, n) for n in (s.landing_table, s.clean_name, s.report_name("type"))]
        layers.restart(spark, s, first)
        assert before == [tables.table_location(spark, n) for n in (s.landing_table, s.clean_name, s.report_name("type"))]
        layers.run_layer(spark, s, "landing", last)


def test_each_layer_runs_alone(spark, sf0001):
    s = layers.new_settings(spark, sf0001, "alone")
    run = layers.latest_run(spark, sf0001)
    lines, clean, reports = (rows(layers.layer_entry(spark, sf0001, name, run, s)) for name in layers.LAYERS)
    assert same_rows(lines, rows(layers.read_landed_lines(spark, s)))
    assert sum(r[2] for r in reports) == 2 * len(clean) > 0


def test_reports_fail_without_clean_table(spark, sf001):
    s = layers.new_settings(spark, sf001, "nogold")
    tables.ensure_namespace(spark, s.namespace)
    with pytest.raises(tables.TableMissingError, match="clean_listing"):
        layers.report(spark, s)
    assert not spark.catalog.tableExists(s.report_name("type"))


def test_overwrite_keeps_old_rows_on_empty_and_failed_writes(spark, sf001):
    got = layers.table_overwrite(spark, sf001)
    assert same_rows(rows(got), rows(listings.silver_rows(spark, sf001)))
    s = layers._silver(spark, sf001, "fail")
    before = rows(spark.table(s.clean_name))
    broken = spark.table(s.clean_name).withColumn(
        "name", F.raise_error(F.lit("boom")).cast("string")
    )
    with pytest.raises(Exception):
        tables.publish(spark, broken, s.clean_name)
    assert same_rows(rows(spark.table(s.clean_name)), before)
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {s.clean_name}").collect()}
    assert props["format-version"] == "2" and tables.VERSION_PROPERTY in props


def test_each_file_sorted_by_country(spark, sf001):
    s = layers._silver(spark, sf001, "sortcheck")
    df = spark.table(s.clean_name).select("country", F.input_file_name().alias("f"))
    by_file = {}
    for r in df.collect():
        by_file.setdefault(r["f"], []).append(r["country"])
    for values in by_file.values():
        non_null = [v for v in values if v is not None]
        assert non_null == sorted(non_null)
        nulls = [i for i, v in enumerate(values) if v is None]
        assert nulls == list(range(len(nulls))) or nulls == list(range(len(values) - len(nulls), len(values)))


def test_one_file_per_report_value(spark, sf001):
    got = layers.write_distributed(spark, sf001)
    assert same_rows(rows(got), rows(report_set(listings.silver_rows(spark, sf001))))
    files = got.select("report", F.input_file_name().alias("f")).distinct()
    counts = {r["report"]: r["n"] for r in files.groupBy("report").agg(F.count("f").alias("n")).collect()}
    assert counts == {"type": 1, "country": 1}


def test_create_is_idempotent_and_describe_shows_properties(spark, sf001):
    cols = layers.table_create(spark, sf001).orderBy("ordinal").collect()
    assert [c["col_name"] for c in cols][:3] == ["id", "name", "brewery_type"]
    assert cols[10]["data_type"] == "double" and len(cols) == 16
    desc = {(r["kind"], r["name"]): r["value"] for r in layers.table_describe(spark, sf001).collect()}
    assert desc[("property", "format-version")] == "2"
    assert desc[("column", "longitude")] == "double"
    assert desc[("location", "location")].endswith("/clean/clean_listing")


def test_table_list_after_refresh(spark, sf001):
    names = sorted(r["table_name"].lower() for r in layers.table_list(spark, sf001).collect())
    assert names == ["clean_listing", "report_listing_country", "report_listing_type"]


def test_append_accumulates_and_replace_keeps_only_last_run(spark, sf001):
    runs = layers.landable_runs(spark, sf001)
    appended = layers.raw_append(spark, sf001)
    from kegstack.plans.ingest import landed_pages

    assert same_rows(rows(appended), rows(landed_pages(spark, sf001).select("body")))
    replaced = layers.raw_replace(spark, sf001)
    assert same_rows(rows(replaced), rows(landed_pages(spark, sf001, runs[-1]).select("body")))


def test_preview_is_repeatable(spark, sf001):
    a = rows(layers.table_preview(spark, sf001))
    assert same_rows(a, rows(layers.table_preview(spark, sf001)))
    assert len([r for r in a if r[0] == "clean"]) == 100


def test_history_merge_equals_batch_history(spark, sf001):
    got = layers.history_refresh(spark, sf001)
    want = listings.listing_scd2(spark, sf001).select(*got.columns)
    assert same_rows(rows(got), rows(want))


def test_resume_lands_combined_pages(spark, sf001):
    from kegstack.plans.ingest import ingest_resume

    s = layers.new_settings(spark, sf001, "resume")
    run_id = layers.latest_run(spark, sf001)
    gaps = layers.resume_run(spark, s, run_id)
    landed = layers.read_landed_lines(spark, s)
    assert same_rows(rows(landed), rows(ingest_resume(spark, sf001, run_id).select("body")))
    assert gaps.join(ingest_resume(spark, sf001, run_id), ["run_id", "page"]).count() == 0


def test_failed_replace_keeps_landed_lines(spark, sf001):
    from kegstack.operators.ingest import IngestError

    s = layers.new_settings(spark, sf001, "keep")
    first = layers.landable_runs(spark, sf001)[0]
    layers.land(spark, s, first, replace=False)
    before = rows(layers.read_landed_lines(spark, s))
    with pytest.raises(IngestError):
        layers.land(spark, s, 424242, replace=True)
    assert same_rows(rows(layers.read_landed_lines(spark, s)), before)


def test_snapshot_of_one_run(spark, sf0001):
    each = listings.run_snapshots(spark, sf0001)
    for run_id in [r[0] for r in each.select("run_id").distinct().collect()]:
        one = listings.run_snapshot(spark, sf0001, run_id)
        assert same_rows(rows(one), rows(each.filter(F.col("run_id") == run_id).drop("run_id")))
        # One shuffle by id serves both the snapshot and a join with other rows of the same ids.
        assert "Aggregate [id#" in one._jdf.queryExecution().optimizedPlan().toString()
