"""Approximate neighbours: recall against brute force, ties, and vectors that take no part."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kegstack.llm import neighbours
from kegstack.llm.neighbours import nearest, nearest_embeddings


@pytest.mark.parametrize(("block", "least"), [(700, 80), (neighbours.ROWS, neighbours.LEAST)], ids=["several blocks", "one block"])
def test_recall_against_brute_force(spark, data_root, monkeypatch, block, least):
    monkeypatch.setattr(neighbours, "ROWS", block)
    monkeypatch.setattr(neighbours, "LEAST", least)
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    got = defaultdict(list)
    for r in sorted(nearest_embeddings(spark, f"{data_root}/sf0.1").collect(), key=lambda r: (r.query_id, r["rank"])):
        got[r.query_id].append((r.vec_id, r.score))
    queries = np.flatnonzero(ids % 20 == 0)
    assert set(got) == set(ids[queries].tolist())
    hits = 0
    for q in queries:
        score = x @ x[q]
        score[q] = -np.inf
        best = {int(ids[i]) for i in np.argsort(-score)[:20]}
        mine = got[int(ids[q])]
        assert len(mine) == 20 and all(np.isclose(s, score[ids == v][0]) for v, s in mine)
        assert [s for _, s in mine] == sorted((s for _, s in mine), reverse=True)
        hits += len(best & {v for v, _ in mine})
    assert hits / (20 * len(queries)) >= 0.9


def test_ties_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0]) for i in range(1500, 0, -1)] + [(2000, None), (2001, [0.0, 0.0]), (2002, [nan, 1.0]), (2003, [1.0, inf]), (2004, [None, 1.0]), (2005, [1.0]), (2006, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(df, F.col("vec_id").isin(1, 40, 2000, 2005), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [(1, i, 5.0) for i in range(2, 7)] + [(40, i, 5.0) for i in range(1, 6)]
    assert nearest(df.limit(0), F.lit(True)).collect() == []
    assert nearest(df.filter("vec_id = 7"), F.lit(True)).collect() == []
