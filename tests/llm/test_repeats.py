"""Exact repeats against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from kegstack.llm.repeats import remove_repeats
from kegstack.llm.suffixes import equal_prefix_groups, suffix_order, words_at


def brute(texts: dict[int, bytes], n: int) -> dict[int, tuple]:
    seen: set[bytes] = set()
    out = {}
    for doc in sorted(texts):
        t = texts[doc]
        mine = [t[i : i + n] for i in range(len(t) - n + 1)]
        gone = [False] * len(t)
        for i, w in enumerate(mine):
            if w in seen:
                gone[i : i + n] = [True] * n
        seen.update(mine)
        spans = sum(g and (not i or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[doc] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("depth", [16, 50])
def test_two_stage_order_is_sorted_and_groups_equal_prefixes(depth):
    rng = np.random.default_rng(3)
    for trial in range(60):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(1, 300)).astype(np.uint8)
        text = np.tile(text[: len(text) // 3 + 1], 4) if trial % 3 == 0 else text
        raw, words = text.tobytes(), words_at(text)
        order = suffix_order(text, words, depth)
        assert sorted(order.tolist()) == list(range(len(text)))
        keys = [raw[i : i + depth] for i in order]
        assert keys == sorted(keys)
        full = order[order + depth <= len(text)]
        groups = equal_prefix_groups(full, words, depth)
        keys = [raw[i : i + depth] for i in full]
        assert all((groups[i] == groups[i - 1]) == (keys[i] == keys[i - 1]) for i in range(1, len(full)))


def test_removal_equals_brute_force(spark):
    rng = random.Random(5)
    # Made-up texts: passages of odd lengths shared between documents, copies, a null, an empty and a long text.
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.randint(40, 200))) for _ in range(12)]
    texts = {}
    for doc in range(-3, 120):
        parts = [rng.choice(passages)[rng.randint(0, 20) :] if rng.random() < 0.5 else "".join(rng.choice("wxyz ") for _ in range(rng.randint(0, 60))) for _ in range(rng.randint(0, 6))]
        texts[doc] = "".join(parts)
    texts[200], texts[201], texts[202], texts[203] = texts[5], texts[5], "", "ab" * 3000
    texts[204], texts[205] = "ab" * 700, None
    df = spark.createDataFrame([(d, t, "x", 1) for d, t in texts.items()], "doc_id long, text string, spans string, kept int").repartition(5)
    got = {r[0]: tuple(r)[1:] for r in remove_repeats(df, 50, keep_text=False).collect()}
    assert got == brute({d: (t or "").encode() for d, t in texts.items()}, 50)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(df).collect() == []
