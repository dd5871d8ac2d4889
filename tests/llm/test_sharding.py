"""Mixture-preserving shards: sizes, places and the mixture of every shard."""

from __future__ import annotations

from collections import Counter, defaultdict

from kegstack.llm.sharding import mix_shards


def test_shards_are_even_and_match_the_mixture(spark):
    sources = ["big"] * 700 + ["mid"] * 200 + [None] * 97 + [""] * 6
    rows = [(i % 1000, s, i) for i, s in enumerate(sources)]  # some keys repeat
    df = spark.createDataFrame(rows, "doc_id long, source string, shard long")
    got = mix_shards(df, 10, seed=3).collect()
    assert len(got) == len(rows)
    assert got[0].asDict().keys() == {"doc_id", "source", "shard", "slot"}
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in got:
        slots[r.shard].append(r.slot)
        mixture[r.shard][r.source] += 1
    assert sorted(slots) == list(range(10))
    assert {len(v) for v in slots.values()} <= {100, 101}
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    for m in mixture.values():
        assert abs(m["big"] - 70) <= 1 and abs(m["mid"] - 20) <= 1 and abs(m[None] - 9.7) <= 2
    again = mix_shards(df.repartition(7), 10, seed=3).collect()
    assert Counter((r.source, r.shard) for r in again) == Counter((r.source, r.shard) for r in got)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "a")], "doc_id long, source string")
    got = mix_shards(df, 40).collect()
    assert len({r.shard for r in got}) == 3 and {r.slot for r in got} == {0}
    assert mix_shards(df.limit(0), 40).collect() == []
