"""Toxicity: held-out accuracy, the label model against votes with known accuracies, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kegstack.llm import toxicity as X


def test_held_out_accuracy(spark, sf001):
    got = X.toxic_documents(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    assert got.filter("score < 0 or score > 1").count() == 0
    rows = got.filter("held_out AND lang = 'en'").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == t] for t in (1, 0))
    assert len(toxic) > 5 and len(clean) > 30
    assert np.mean(toxic) > 0.75 and np.mean(clean) < 0.03


def test_votes():
    texts = ["You are an IDIOT.", None, "", "idiotically", "shut  up, please!! really!! now!!", "THIS IS SHOUTED LOUDLY", "go to the hell"]
    got = X.votes(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]))
    terms = X.LEXICON + X.COURTESY
    spoke = [{terms[j][0] if j < len(terms) else j - X.VOTERS for j in range(X.VOTERS) if v >> j & 1} for v in got.tolist()]
    assert spoke == [{"idiot"}, set(), set(), set(), {"shut up", "please", -1}, {-2}, {"damn"}]


def test_label_model_finds_accuracies_and_dependences(spark):
    rng = np.random.default_rng(5)
    toxic = rng.random(20_000) < 0.1
    spoke = rng.random((20_000, 8)) < np.where(toxic[:, None], np.linspace(0.3, 0.6, 8), 0.01)
    spoke[:, 7] = np.where(rng.random(20_000) < 0.9, spoke[:, 6], spoke[:, 7])  # this voter mostly repeats another
    patterns, n = np.unique((spoke << np.arange(8)).sum(axis=1), return_counts=True)
    df = spark.createDataFrame([(int(p), int(c)) for p, c in zip(patterns, n)], "votes long, n long")
    model = X.fit_label_model(df)
    assert abs(model.toxic - 0.1) < 0.02
    rates = [[spoke[toxic == bool(y), j].mean() for j in range(6)] for y in (0, 1)]
    assert np.abs(model.speaks[:, 0, :6][:, model.parent[:6] < 0] - np.array(rates)[:, model.parent[:6] < 0]).max() < 0.05
    assert model.parent[7] == 6 or model.parent[6] == 7
    found = model.posterior((spoke << np.arange(8)).sum(axis=1)) >= 0.5
    assert (found == toxic).mean() > 0.97


def test_labels_teach_insults_that_no_voter_knows(spark):
    # A made-up language whose insults all begin alike, with an ending of their own.
    rng = np.random.default_rng(3)
    common = np.array(["telo", "marin", "sufa", "okel", "drini", "pavo", "lumet", "hasi"])
    rows = [(i, " ".join([*rng.choice(common, 12), *([f"žgrumb{rng.integers(12)}", f"žgrumba{i}"] if i % 4 == 0 else [])])) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in X.score_toxicity(docs, X.fit_toxicity(docs.filter("doc_id < 600"), labels)).collect()}
    assert min(got[i] for i in range(600, 800) if i % 4 == 0) > 0.6
    assert max(got[i] for i in range(600, 800) if i % 4) < 0.2


def test_odd_rows(spark):
    # Made-up insults, repeated so that the classifier has something to learn from.
    rows = [(i, ["what a lovely day at the lake", "you stupid moron you pathetic clown", None, "", "...", "a very long text " * 20_000][i % 6]) for i in range(120)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, toxic int, words string")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 0), (3, 0, 1), (999, 1, 1)], "doc_id long, toxic int, score int")
    for known in (labels, labels.limit(0), None):
        got = {r.doc_id: r.score for r in X.score_toxicity(docs, X.fit_toxicity(docs, known)).collect()}
        assert len(got) == 120 and all(0 <= s <= 1 for s in got.values())
        assert got[1] > max(got[d] for d in (0, 2, 3, 4, 5)) and got[2] == got[3]
    empty = X.fit_toxicity(docs.limit(0), labels)
    assert X.score_toxicity(docs, empty).agg(F.countDistinct("score")).first()[0] == 1
    assert X.score_toxicity(docs.limit(0), empty).collect() == []
