"""Groups of similar texts from shared signature bands, checked exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.llm import text as T
from kegstack.operators.graph import components
from kegstack.session import work_root

#: Turns the texts of a block into ``(shingle hashes, row of each)``.
Shingler = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
#: Rounds in which every band compares its items with one leader.
ROUNDS = 3
#: Bits of a text's sketch. Texts of far more shingles than this are compared without its help.
BITS = 1024
_WORDS = [f"w{i}" for i in range(BITS // 64)]


def jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int, weigh: Callable[[np.ndarray], np.ndarray] | None) -> np.ndarray:
    """Jaccard similarity of ``n`` pairs of texts from their shingles and rows.

    With ``weigh``, shingles count as often as they occur, times their weight; without, each counts once.
    Two texts without shingles have similarity 0.
    """
    keys, rows = np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])
    if not len(keys):
        return np.zeros(n)
    first, which = T.distinct(T.mix(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    left = np.bincount(which[: len(a[0])], minlength=len(first))
    right = np.bincount(which[len(a[0]) :], minlength=len(first))
    if weigh is None:
        left, right = np.minimum(left, 1), np.minimum(right, 1)
    weight = np.ones(len(first)) if weigh is None else weigh(keys[first])
    common = np.bincount(rows[first], weight * np.minimum(left, right), minlength=n)
    return common / np.maximum(np.bincount(rows[first], weight * np.maximum(left, right), minlength=n), 1e-300)


def _compare(shingle: Shingler, weigh: Callable[[np.ndarray], np.ndarray] | None, threshold: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(T.blocks(batches, "text_a", 1 << 20), "text_b", 1 << 20):
            sides = [shingle(*T.text_bytes(block.column(c))) for c in ("text_a", "text_b")]
            near = pa.array(jaccard(*sides, block.num_rows, weigh) >= threshold)
            yield pa.RecordBatch.from_arrays([block.column("a"), block.column("b")], ["a", "b"]).filter(near)

    return compare


def sketches(keys: np.ndarray, rows: np.ndarray, n: int, repeats: bool) -> np.ndarray:
    """``BITS`` bits per text, each telling whether an odd number of its shingles fall on it.

    A shingle that only one of two texts has changes one bit, so their sketches never differ in more bits than
    the texts differ in shingles. With ``repeats``, a shingle counts as often as it occurs.
    """
    order = np.argsort(T.mix(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    keys, rows = keys[order], rows[order]
    head = np.ones(len(keys), dtype=bool)
    head[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(head)
    if repeats:
        nth = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
        keys = keys + nth.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    else:
        keys, rows = keys[first], rows[first]
    bit = (T.mix(keys) % np.uint64(BITS)).astype(np.int64)
    odd = np.bincount(rows * BITS + bit, minlength=n * BITS) & 1
    return np.packbits(odd.astype(bool).reshape(n, BITS), axis=1).view(np.int64)


def _sketch(shingle: Shingler, weigh: Callable[[np.ndarray], np.ndarray] | None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches, "text", 1 << 17):
            keys, rows = shingle(*T.text_bytes(block.column("text")))
            if weigh is None:
                first, _ = T.distinct(T.mix(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
                size = np.bincount(rows[first], minlength=block.num_rows).astype(float)
            else:
                size = np.bincount(rows, weigh(keys), minlength=block.num_rows)
            words = sketches(keys, rows, block.num_rows, weigh is not None)
            yield pa.RecordBatch.from_arrays([block.column("item"), pa.array(size), *(pa.array(w) for w in words.T.copy())], ["item", "size", *_WORDS])

    return sketch


def similar_groups(members: DataFrame, texts: DataFrame, shingle: Shingler, threshold: float, weigh: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``(item, root)``: items joined by chains of texts at least ``threshold`` similar.

    ``members`` are distinct ``(key, item)`` rows of items that share a band, ``texts`` their ``(item, text)``. ``weigh``
    must give every shingle a weight of at least 1.

    In each of the first rounds, every band compares its items with one leader: the item that shares the most bands with
    others, which is near the middle of its group. Items already in the leader's group are not compared again, so a
    large group of copies costs one comparison per copy. No similar pair of a band is lost by that: in the end, all its pairs
    from different groups are looked at. Sketches of the texts rule out most of those that are not similar, and only the rest is compared.
    """
    work_root(members.sparkSession)

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = pairs.join(texts.select(F.col("item").alias("b"), F.col("text").alias("text_b")), "b")
        pairs = pairs.join(texts.select(F.col("item").alias("a"), F.col("text").alias("text_a")), "a")
        return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_compare(shingle, weigh, threshold), "a long, b long").checkpoint()

    crowd = members.join(members.groupBy("key").agg(F.count("*").alias("n")), "key").groupBy("item").agg(F.sum("n").alias("crowd"))
    rest = members.join(crowd, "item").select("key", "item", "crowd", F.col("item").alias("root")).checkpoint()
    groups = None
    for _ in range(ROUNDS):
        leaders = rest.groupBy("key").agg(F.max(F.struct("crowd", "item", "root")).alias("leader"))
        led = rest.join(leaders, "key").filter("item != leader.item")
        pairs = led.filter("root != leader.root").select(F.least("item", "leader.item").alias("a"), F.greatest("item", "leader.item").alias("b"))
        links = similar(pairs.distinct())
        groups = components(links if groups is None else links.unionByName(groups.select(F.col("item").alias("a"), F.col("root").alias("b")))).checkpoint()
        rest = led.select("key", "item", "crowd").join(groups, "item", "left").withColumn("root", F.coalesce("root", "item"))
        mixed = rest.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).filter("lo < hi")
        rest = rest.join(mixed, "key", "left_semi").select("key", "item", "crowd", "root").checkpoint()
        if rest.isEmpty():
            return groups
    # Every remaining item with its sketch and all its bands, so that a pair is made in its first common band only.
    bands = rest.groupBy("item", "root").agg(F.collect_list("key").alias("keys"))
    drawn = texts.join(bands.select("item"), "item", "left_semi").mapInArrow(_sketch(shingle, weigh), f"item long, size double, {', '.join(f'{w} long' for w in _WORDS)}")
    known = bands.join(drawn, "item").withColumn("key", F.explode("keys")).checkpoint()
    a, b = known.alias("a"), known.alias("b")
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"a.{w}").bitwiseXOR(F.col(f"b.{w}"))) for w in _WORDS])
    close = differ <= (F.col("a.size") + F.col("b.size")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    once = F.array_min(F.array_intersect("a.keys", "b.keys")) == F.col("a.key")
    apart = (F.col("a.key") == F.col("b.key")) & (F.col("a.item") < F.col("b.item")) & (F.col("a.root") != F.col("b.root"))
    late = similar(a.join(b, apart & close & once).select(F.col("a.item").alias("a"), F.col("b.item").alias("b")))
    return groups if late.isEmpty() else components(late.unionByName(groups.select(F.col("item").alias("a"), F.col("root").alias("b"))))
