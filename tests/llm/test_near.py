"""Near-duplicate classes of planted copies, and components of graphs."""

from __future__ import annotations

import random

import numpy as np

from kegstack.operators.graph import components
from kegstack.llm.near import BANDS, PER_BAND, near_duplicates, weighted_samples


def test_samples_agree_as_often_as_the_weighted_similarity():
    rng = np.random.default_rng(8)
    agree = []
    for _ in range(60):
        keys = rng.integers(0, 1 << 63, 80, dtype=np.uint64)
        a, b = rng.uniform(0.5, 6, 80), rng.uniform(0.5, 6, 80)
        x, y = (weighted_samples(keys, np.zeros(80, dtype=int), w, 1)[:, 0] for w in (a, b))
        agree.append((np.mean(x == y), np.minimum(a, b).sum() / np.maximum(a, b).sum()))
    got, want = np.mean(agree, axis=0)
    assert abs(got - want) < 4 * np.sqrt(want * (1 - want) / (60 * BANDS * PER_BAND))


def test_copies_join_and_other_documents_do_not(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    texts, want = {}, {}
    for group in range(40):
        text = [rng.choice(words) for _ in range(rng.randint(150, 400))]
        for copy in range(rng.choice([1, 2, 5])):
            doc = group * 10 + copy
            near = list(text)
            if copy:
                near[rng.randrange(len(near))] = "changed"
            texts[doc], want[doc] = " ".join(near), group * 10
    texts |= {900: None, 901: "", 902: "Two words", 903: "two, words!", 904: "other", 905: texts[0], 906: "again " * 50_000}
    want |= {900: 900, 901: 900, 902: 902, 903: 902, 904: 904, 905: 0, 906: 906}
    df = spark.createDataFrame([(d, t, 1) for d, t in texts.items()], "doc_id long, text string, item int")
    assert {r.doc_id: r.class_id for r in near_duplicates(df).collect()} == want
    assert near_duplicates(df.limit(0)).collect() == []


def test_near_copies_in_a_third_of_all_documents(spark):
    rng = random.Random(12)
    text = [f"word{i}" for i in range(300)]
    texts = {}
    for doc in range(300):
        texts[doc] = list(text) if doc % 3 == 0 else [f"own{doc}x{i}" for i in range(60)]
        for part in range(3 if doc % 3 == 0 and doc else 0):  # three edits change 15 shingles
            texts[doc][100 * part + rng.randrange(10, 90)] = f"edit{doc}x{part}"
    df = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_duplicates(df).collect()} == {d: 0 if d % 3 == 0 else d for d in texts}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1000, 1400)] + [(5, i) for i in range(10, 500)] + [(7, 7), (600, 601), (601, 600)]
    got = {r.item: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 1000 for i in range(1000, 1401)} | {i: 5 for i in [5, *range(10, 500)]} | {600: 600, 601: 600}
    assert got == want


def test_components_move_links_once_per_step(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200) if i % 20], "a long, b long")
    context = spark.sparkContext
    context.setJobGroup("components", "count the stages")
    try:
        got = {r.item: r.root for r in components(links).collect()}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert got == {i: max(i - 1, 0) // 20 * 20 + 1 for i in range(1, 201)}
    tracker = context.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("components") for stage in tracker.getJobInfo(job).stageIds}
    assert len(stages) < 70  # every stage writes files for each of its tasks
