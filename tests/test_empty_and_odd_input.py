"""Rules that must not depend on the size or spelling of the input."""

from __future__ import annotations

from pyspark.sql import functions as F

from kegstack.session import fresh_dir, fresh_namespace
from kegstack.sinks import tables
from kegstack.sources.eventlog import parse_events
from kegstack.sources.pages import records_from_bodies


def test_valid_event_lines_are_kept(spark):
    # Event lines made up for the test: plain, with a repeated key, cut off, no JSON, and very long.
    lines = ['{"Event":"a"}', '{"Event":"a","x":1,"x":2}', '{"Event":"a"', "<html>"]
    df = spark.createDataFrame([(str(i), i, x) for i, x in enumerate(lines)], "log_name string, line_no int, line string")
    long = df.filter("line_no = 0").select(F.lit("4").alias("log_name"), F.lit(4).alias("line_no"), F.concat(F.lit('{"Event":"a","x":"'), F.repeat(F.lit("x"), 140_000_000), F.lit('"}')).alias("line"))
    assert {r.line_no: r.valid for r in parse_events(df).collect()} == {0: True, 1: True, 2: False, 3: False}
    assert parse_events(long).select("valid").first().valid


def test_an_element_that_is_no_object_spoils_the_body(spark):
    bodies = ['[{"id":"1"}, null]', '[{"id":"1"},{"id":"2"}]', '[{"other":1}]', "[]"]
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    got = sorted((r.n, r.id) for r in records_from_bodies(df, keep=("n",)).collect() if r.id) + [r.n for r in records_from_bodies(df, keep=("n",)).collect() if not r.id]
    assert got == [(1, "1"), (1, "2"), 0, 2]


def test_an_empty_merge_empties_the_table(spark):
    root, space = fresh_dir(spark, "empty"), fresh_namespace("empty")
    rows = spark.createDataFrame([("a",)], "id string")
    tables.ensure_namespace(spark, space, root)
    tables.ensure_table(spark, f"{space}.t", rows.schema, f"{root}/t")
    tables.publish(spark, rows, f"{space}.t")
    assert not tables.publish(spark, rows.limit(0), f"{space}.t") and spark.table(f"{space}.t").count() == 1
    assert tables.publish(spark, rows.limit(0), f"{space}.t", allow_empty=True) and spark.table(f"{space}.t").count() == 0
