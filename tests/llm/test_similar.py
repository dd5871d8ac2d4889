"""Groups of one band against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from kegstack.llm.lines import SHINGLE, shingle_lines
from kegstack.llm.near import shingle_words
from kegstack.llm.similar import similar_groups, sketches


def test_no_similar_pair_of_a_band_is_lost(spark):
    rng = random.Random(12)
    texts = []
    for _ in range(6):
        line = [rng.choice("abcdefgh ") for _ in range(300)]
        for _ in range(12):  # every text drifts a little further from the first
            texts.append("".join(line))
            for _ in range(rng.choice([1, 2, 3, 4])):
                line[rng.randrange(300)] = rng.choice("xyz")
    rng.shuffle(texts)
    sets = [{t[i : i + SHINGLE] for i in range(len(t) - SHINGLE + 1)} for t in texts]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if w == high else w for w in want]
    members = spark.createDataFrame([(7, i) for i in range(len(texts))], "key long, item long")
    named = spark.createDataFrame(list(enumerate(texts)), "item long, text string")
    got = {r["item"]: r["root"] for r in similar_groups(members, named, shingle_lines, 0.8).collect()}
    assert [got.get(i, i) for i in range(len(texts))] == want


def test_unlike_texts_with_a_common_passage_are_hardly_compared(spark):
    rng = random.Random(3)

    def some(n: int) -> str:
        return "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))

    passage = some(150)
    texts = [passage + some(100) for _ in range(400)]
    copied = some(250)
    texts += [copied[:at] + "#" + copied[at + 1 :] for at in range(200)]  # all of them similar to each other
    compared = spark.sparkContext.accumulator(0)

    def counted(data, offsets):
        compared.add(len(offsets) - 1)
        return shingle_lines(data, offsets)

    members = spark.createDataFrame([(k, i) for i in range(len(texts)) for k in (7, 8)], "key long, item long")
    named = spark.createDataFrame(list(enumerate(texts)), "item long, text string")
    got = {r["item"]: r["root"] for r in similar_groups(members, named, counted, 0.8).collect()}
    assert got == dict.fromkeys(range(400, 600), 400)
    assert compared.value < 20 * len(texts)


def test_sketches_differ_in_no_more_bits_than_texts_in_shingles():
    rng = random.Random(5)
    for repeats in (False, True):
        words = [[rng.choice("abcdefgh") for _ in range(rng.randint(1, 400))] for _ in range(30)]
        data = [" ".join(w).encode() for w in words]
        offsets = np.cumsum([0, *map(len, data)])
        keys, rows = shingle_words(np.frombuffer(b"".join(data), dtype=np.uint8), offsets)
        bits = sketches(keys, rows, len(data), repeats)
        for i in range(30):
            for j in range(i):
                a, b = (np.unique(keys[rows == k], return_counts=True) for k in (i, j))
                a, b = (dict(zip(k.tolist(), c.tolist() if repeats else [1] * len(k))) for k, c in (a, b))
                apart = sum(abs(a.get(k, 0) - b.get(k, 0)) for k in a.keys() | b.keys())
                assert np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)).sum() <= apart
