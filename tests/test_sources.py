"""Reply bodies read from a column and from landed files give the same records; cleaning laws hold."""

from __future__ import annotations

import os
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import rows, same_rows
from kegstack.functions.text import one_line
from kegstack.operators.clean import cast_lenient, dedup_by_key, trim_strings
from kegstack.operators.reports import report_set
from kegstack.sources.pages import read_landed, records_from_bodies

# Made-up reply bodies: good pages, an object, empty and blank bodies, broken JSON, HTML,
# a mixed array, pretty-printed text with CR/LF, unknown and wrongly cased fields, nested values.
BODIES = [
    '[{"id": " a1 ", "name": "Alpha", "longitude": "1.5", "latitude": " -2"}, {"id": "a2", "city": "X"}]',
    '{"id": "o1", "brewery_type": "micro", "country": "Estavia"}',
    "[]",
    "",
    "   ",
    '[{"id": "t1"}, {"id": ',
    "<html><body>502 Bad Gateway</body></html>",
    '[{"id": "m1"}, 7]',
    '[\r\n  {"id": "p1",\n   "Name": "Wrong case", "created_at": "2026-01-01"}\r\n]',
    '[{"id": "n1", "phone": "555", "website_url": null, "state": true}]',
]


def test_column_and_file_readers_agree(spark):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "page int, body string")
    from_column = records_from_bodies(df, keep=()).select("*")
    folder = os.path.join(tempfile.mkdtemp(prefix="landed-"), "lines")
    df.select(one_line("body").alias("value")).write.text(folder)
    from_files = read_landed(spark, folder)
    assert same_rows(rows(from_column), rows(from_files))
    assert from_column.filter(F.col("id") == " a1 ").count() == 1
    assert from_column.count() == 8


def test_nested_value_text_differs_only_in_spacing(spark):
    # A made-up record with an object where text is expected.
    df = spark.createDataFrame([('[{"id": "n1", "phone": {"a": [1, 2]}}]',)], "body string")
    folder = os.path.join(tempfile.mkdtemp(prefix="landed-"), "lines")
    df.select(F.col("body").alias("value")).write.text(folder)
    column_text = records_from_bodies(df).first()["phone"]
    file_text = read_landed(spark, folder).first()["phone"]
    assert file_text == '{"a": [1, 2]}' and column_text.replace(" ", "") == file_text.replace(" ", "")


texts = st.one_of(st.none(), st.text(alphabet=" ab\t\xa0", max_size=6))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(texts, texts), min_size=1, max_size=12))
def test_trim_is_idempotent(spark, values):
    df = spark.createDataFrame(values, "id string, name string")
    once = trim_strings(df)
    assert rows(trim_strings(once)) == rows(once)
    assert all((v is None) == (w is None) for (v, _), (w, _) in zip(values, rows(once)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, "1", " 1", "2", ""]), st.sampled_from(["micro", "nano", None]),
                          st.sampled_from(["1.5", "x", None, "NaN"])), min_size=1, max_size=15))
def test_clean_reports_sum_to_rows(spark, values):
    df = spark.createDataFrame(values, "id string, brewery_type string, longitude string")
    df = df.withColumn("country", F.lit("C")).withColumn("latitude", F.lit("1"))
    cleaned = dedup_by_key(cast_lenient(trim_strings(df)), ["id"])
    n = cleaned.count()
    assert n == len({None if v[0] is None else v[0].strip(" ") for v in values})
    sums = {r["report"]: r["s"] for r in report_set(cleaned).groupBy("report").agg(F.sum("count").alias("s")).collect()}
    assert sums == {"type": n, "country": n}
    shuffled = dedup_by_key(cast_lenient(trim_strings(df.repartition(3))), ["id"])
    assert same_rows(rows(cleaned), rows(shuffled))
