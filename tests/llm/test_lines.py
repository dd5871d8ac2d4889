"""Line removal against a comparison of all pairs."""

from __future__ import annotations

import random

from kegstack.llm.lines import SHORTEST, drop_repeated_lines


def brute(texts: dict[int, str], threshold: float) -> dict[int, str]:
    places = [(d, i, x) for d in sorted(texts) for i, x in enumerate((texts[d] or "").split("\n")) if x]
    sets = [{x.lower().encode()[i : i + 10] for i in range(len(x.encode()) - 9)} for *_, x in places]
    root = list(range(len(places)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(places)):
        for j in range(i):
            long = min(len(places[i][2].encode()), len(places[j][2].encode())) >= SHORTEST
            if places[i][2] == places[j][2] or long and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    gone = {(d, n) for i, (d, n, _) in enumerate(places) if find(i) != i}
    return {d: t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in texts.items()}


def test_lines_equal_brute_force(spark):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz "
    base = ["".join(rng.choice(letters) for _ in range(rng.randint(60, 300))) for _ in range(25)]

    def variant() -> str:
        line = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 0, 1])):
            line[rng.randrange(len(line))] = "É"
        return "".join(line)

    texts = {d: "\n".join(variant() if rng.random() < 0.5 else rng.choice(["short", "", "".join(rng.choice(letters) for _ in range(80))]) for _ in range(rng.randint(0, 6))) for d in range(-5, 60)}
    texts |= {100: None, 101: "", 102: "\n".join([base[0]] * 500), 103: "word " * 40_000}
    df = spark.createDataFrame([(d, t, "x", 9) for d, t in texts.items()], "doc_id long, text string, keys string, n_removed int")
    got = drop_repeated_lines(df).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "keys", "n_removed"}
    want = brute(texts, 0.8)
    assert {r.doc_id: r.text for r in got} == want
    assert all(r.n_removed == (texts[r.doc_id] or "").count("\n") - (r.text or "").count("\n") for r in got if r.text)


def test_short_lines_repeat_only_exactly(spark):
    texts = {1: "All rights reserved.\n\nPage 10 of 120\nx", 2: "First\n\nAll rights reserved.\nPage 11 of 120", 3: "x\nAll rights reserved.", 4: "}\n" * 20_000 + "end"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in drop_repeated_lines(df).collect()}
    assert got == {1: (texts[1], 0), 2: ("First\n\nPage 11 of 120", 1), 3: ("", 2), 4: ("}\nend", 19_999)}


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
