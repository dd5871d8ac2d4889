"""Cleaning operators on small literal inputs, including odd rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kegstack.operators.clean import cast_lenient, dedup_by_key, trim_strings
from kegstack.operators.reports import count_by, report_set
from kegstack.schema import RAW_RECORD
from kegstack.sources.pages import records_from_bodies


def _raw(spark, rows):
    full = [tuple(r.get(f) for f in RAW_RECORD.fieldNames()) for r in rows]
    return spark.createDataFrame(full, RAW_RECORD)


def test_trim_cast_dedup_three_rows(spark):
    base = {"brewery_type": "micro", "country": "CountryA", "longitude": "10.123", "latitude": "20.456"}
    df = _raw(
        spark,
        [
            {**base, "id": "1", "name": " Brewery A "},
            {"id": "2", "name": "Brewery B", "brewery_type": "nano", "country": "CountryB",
             "longitude": "invalid", "latitude": "30.789"},
            {**base, "id": "1", "name": " Brewery A "},
        ],
    )
    out = dedup_by_key(cast_lenient(trim_strings(df)), ["id"]).orderBy("id").collect()
    assert len(out) == 2
    assert out[0]["name"] == "Brewery A" and out[0]["longitude"] == 10.123 and out[0]["latitude"] == 20.456
    assert out[1]["longitude"] is None and out[1]["latitude"] == 30.789


def test_trim_only_plain_spaces(spark):
    df = spark.createDataFrame([(" a ",), ("  ",), ("\ta\n",), ("\xa0a ",), (None,)], "s string")
    got = [r[0] for r in trim_strings(df).collect()]
    assert got == ["a", "", "\ta\n", "\xa0a", None]
    twice = [r[0] for r in trim_strings(trim_strings(df)).collect()]
    assert twice == got


def test_lenient_cast(spark):
    texts = ["invalid", "", "1,5", "1.5", "1e3", "NaN", "Infinity", "-Infinity", "999", "-0.25", None]
    df = spark.createDataFrame([(t, t) for t in texts], "longitude string, latitude string")
    got = [r[0] for r in cast_lenient(df).collect()]
    assert got[:3] == [None, None, None]
    assert got[3:5] == [1.5, 1000.0]
    assert math.isnan(got[5]) and got[6] == math.inf and got[7] == -math.inf
    assert got[8:] == [999.0, -0.25, None]


def test_dedup_keys_and_tiebreak(spark):
    df = spark.createDataFrame(
        [(None, "b"), (None, "a"), ("1", None), ("1", "z"), ("", "q"), ("1", "z")], "id string, name string"
    )
    got = {r["id"]: r["name"] for r in dedup_by_key(df, ["id"]).collect()}
    assert got == {None: "a", "1": "z", "": "q"}


def test_dedup_independent_of_partitioning(spark):
    rows = [(str(i % 7), f"n{(i * 13) % 11}", None if i % 5 == 0 else f"c{i % 3}") for i in range(200)]
    df = spark.createDataFrame(rows, "id string, name string, city string")
    a = sorted(dedup_by_key(df.repartition(1), ["id"]).collect())
    b = sorted(dedup_by_key(df.repartition(13, "name"), ["id"]).collect())
    assert a == b


def test_reports(spark):
    df = spark.createDataFrame(
        [("micro", "CountryA"), ("nano", "CountryB"), ("micro", "CountryA"), (None, None)],
        "brewery_type string, country string",
    )
    types = {r[0]: r[1] for r in count_by(df, "brewery_type").collect()}
    assert types == {"micro": 2, "nano": 1, None: 1}
    rs = {(r[0], r[1]): r[2] for r in report_set(df).collect()}
    assert rs == {("type", "micro"): 2, ("type", "nano"): 1, ("type", None): 1,
                  ("country", "CountryA"): 2, ("country", "CountryB"): 1, ("country", None): 1}


def test_records_from_bodies_edge_cases(spark):
    # Made-up reply bodies: good, object, empty, blank, truncated, mixed array, non-JSON, pretty-printed.
    bodies = [
        (1, '[{"id":2,"name":"a"},{"ID":"5","Name":"b"}]'),
        (2, '{"id":"o"}'),
        (3, "[]"),
        (4, ""),
        (5, '[{"id":"7"},{"id":'),
        (6, '[{"id":"8"},3]'),
        (7, "not json"),
        (8, '[\n {"id": "p", "extra": 1}\r\n]'),
    ]
    df = spark.createDataFrame(bodies, "page int, body string")
    got = sorted(
        ((r["page"], r["id"], r["name"]) for r in records_from_bodies(df, keep=("page",)).collect()),
        key=repr,
    )
    want = [(1, None, None), (1, "2", "a"), (2, "o", None), (5, None, None), (6, None, None),
            (7, None, None), (8, "p", None)]
    assert got == sorted(want, key=repr)
    assert records_from_bodies(df, keep=("page",)).filter(F.col("page") == 3).count() == 0
