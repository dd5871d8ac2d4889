"""Decontamination: planted questions, with other slots too, and documents that only look alike."""

from __future__ import annotations

from kegstack.llm import contamination
from kegstack.llm.contamination import contaminated_documents, find_questions

# Questions and documents are made up for the tests.
ASK = "If Anna buys 12 apples and then Anna sells 12 apples to Peter for 3 dollars each, how much money does she have left over?"
OTHER = "Which of the following rivers flows through the largest number of countries before it reaches the sea at last?"
FILL = "Some words about nothing in particular that fill the page before the rest. "


def test_questions_are_found_with_other_values(spark, monkeypatch):
    monkeypatch.setattr(contamination, "PASS_BYTES", 100)  # several passes
    docs = {
        1: FILL + ASK + " " + FILL,
        2: FILL + ASK.replace("Anna", "Maria").replace("12", "40").replace("Peter", "José").replace("dollars", "euros"),
        3: FILL + ASK.replace("12", "40", 1),  # equal slots hold different values
        4: FILL * 50,
        5: None,
        6: "",
        7: (FILL * 3000) + OTHER.upper(),
        8: OTHER[:40],
        9: "What is two and two?",
        10: FILL + ASK,
    }
    df = spark.createDataFrame([(d, t, 0.0) for d, t in docs.items()], "doc_id long, text string, share double")
    items = [(1, ASK), (2, OTHER), (2, OTHER), (3, None), (4, ""), (5, "too short"), (6, "What is two and two?")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in find_questions(df, bench).collect())
    assert got == [(1, 1), (2, 1), (7, 2), (9, 6), (10, 1)]
    assert find_questions(df.limit(0), bench).collect() == [] and find_questions(df, bench.limit(0)).collect() == []


def test_short_questions(spark):
    docs = {
        1: FILL + "What is 12 + 45?",
        2: "so we come to this What is the capital of France",
        3: "so we come to this What is the capital of Spain",
        4: FILL + "Madrid is the capital of Spain, and 12 is not 45.",
        5: "after 12 Days of rain fall here",
        6: "What is 13 + 45?",
    }
    items = {1: "What is 12 + 45?", 2: "What is the capital of France?", 3: "Days of rain fall here"}
    df, bench = spark.createDataFrame(list(docs.items()), "doc_id long, text string"), spark.createDataFrame(list(items.items()), "item_id long, text string")
    assert sorted(tuple(r) for r in find_questions(df, bench).collect()) == [(1, 1, 1.0), (2, 2, 1.0), (3, 2, 1.0), (5, 3, 1.0)]


def test_whole_passages_in_the_corpus(spark, sf001):
    items = {r.item_id: r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()}
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    exact = {(d, i) for d, t in docs.items() for i, q in items.items() if q and len(q.split()) >= 4 and q in t}
    assert exact and exact <= {(r.doc_id, r.item_id) for r in contaminated_documents(spark, sf001).collect()}
