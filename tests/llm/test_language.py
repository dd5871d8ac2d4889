"""Language identification: held-out accuracy, and rows without a language."""

from __future__ import annotations

from pyspark.sql import functions as F

from kegstack.llm.language import document_languages, fit_languages, identify_languages


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").filter("held_out")
    right, n = got.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97
    assert got.filter("score < 0 or score > 1").count() == 0


def test_odd_rows(spark):
    rows = [(1, "a plain text about rivers", "en"), (2, "ein kurzer Satz über Flüsse", "de"), (3, "un texte simple", "fr"), (4, "xx", "zz")] * 3
    rows += [(9, None, "en"), (10, "", None), (11, "123 !?", "en"), (12, "。", None), (13, "Ж", None), (14, "long words " * 50_000, None)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, score int")
    got = [(r.doc_id, r.lang_pred) for r in identify_languages(df, fit_languages(df)).collect()]
    assert len(got) == len(rows)
    assert {d for d, p in got if p == "und"} == {9, 10, 11, 12}
    assert set(got) >= {(1, "en"), (2, "de"), (3, "fr"), (4, "zz")}
    assert fit_languages(df.limit(0)) is None
    assert {r.lang_pred for r in identify_languages(df, None).collect()} == {"und"}
    assert identify_languages(df.limit(0), None).collect() == []
