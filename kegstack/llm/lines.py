"""Removal of lines that occur again, exactly or nearly, anywhere in the corpus.

Equal lines of any length are one group. Longer lines are also compared by their sets of ten-byte
shingles: MinHash signatures in many short bands find candidates with high recall, exact Jaccard
similarity confirms them, and a distributed union-find groups them. Of each group the first line of
the least document stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm import text as T
from kegstack.llm.shared import PAIRS, pack_pairs, shared_keys
from kegstack.llm.similar import similar_groups

#: Shorter lines, in bytes, are repetitions only if they are equal: in so few words one other byte is another statement.
SHORTEST = 30
SHINGLE = 10
BANDS, PER_BAND = 10, 4
_CHUNK = 1 << 16


def _spans(data: np.ndarray, offsets: np.ndarray, shortest: int = 1) -> tuple[np.ndarray, ...]:
    """``(start, end, row, line number, hash)`` of the lines of at least ``shortest`` bytes."""
    breaks = data == 10
    start, end, row = T.runs(~breaks, offsets)
    at = np.flatnonzero(end - start >= shortest)
    start, end, row = start[at], end[at], row[at]
    before = np.concatenate([[0], np.cumsum(breaks)])
    return start, end, row, before[start] - before[offsets[row]], T.span_hashes(data, start, end).view(np.int64)


def _shingle_hashes(data: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the ten bytes from each position on."""
    folded = np.concatenate([T.fold_case(data), np.zeros(SHINGLE, dtype=np.uint8)])
    words = np.ndarray((len(data) + 2,), "<u8", folded, 0, (1,))
    out = np.empty(len(data), dtype=np.uint32)
    for at in range(0, len(data), _CHUNK):
        h = words[at : at + _CHUNK + 2].copy()
        h = h[: len(out[at : at + _CHUNK])] * np.uint64(0x9E3779B97F4A7C15) ^ h[2 : 2 + len(out[at : at + _CHUNK])] * np.uint64(0xBF58476D1CE4E5B9)
        h ^= h >> np.uint64(31)
        h *= np.uint64(0x94D049BB133111EB)
        out[at : at + _CHUNK] = h >> np.uint64(32)
    return out


def signature_bands(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """``BANDS`` 64-bit keys per line; similar lines share at least one with high probability."""
    hashes = np.append(_shingle_hashes(data), np.uint32(0))
    last = end - SHINGLE + 1
    rng = np.random.default_rng(11)
    seeds = rng.integers(1, 1 << 32, (2, BANDS * PER_BAND), dtype=np.uint32) | np.uint32(1)
    least = np.empty((BANDS * PER_BAND, len(start)), dtype=np.uint32)
    at = 0
    while at < len(start):  # groups of lines that fit the processor's cache
        to = max(int(np.searchsorted(end, start[at] + _CHUNK)), at + 1)
        base = start[at]
        part = hashes[base : last[to - 1] + 1]
        cuts = np.stack([start[at:to] - base, last[at:to] - base], axis=1).ravel()
        for k in range(BANDS * PER_BAND):
            x = part ^ seeds[0, k]
            x *= seeds[1, k]
            x ^= x >> np.uint32(15)
            least[k, at:to] = np.minimum.reduceat(x, cuts)[::2]
        at = to
    keys = np.zeros((BANDS, len(start)), dtype=np.uint64)
    for k in range(BANDS * PER_BAND):
        keys[k // PER_BAND] = T.mix(keys[k // PER_BAND] + least[k] + np.uint64(k + 1))
    return keys


def _send_bands(buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches, "text"):
            data, offsets = T.text_bytes(block.column("text"))
            start, end, _, _, line = _spans(data, offsets, SHORTEST)
            first = np.sort(np.unique(line, return_index=True)[1])
            if len(first):
                keys = signature_bands(data, start[first], end[first])
                yield pack_pairs(keys.ravel(), np.tile(line[first], BANDS), buckets)

    return send


def _list_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in T.blocks(batches, "text"):
        _, _, row, number, line = _spans(*T.text_bytes(block.column("text")))
        yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(row)), pa.array(number), pa.array(line)], ["doc_id", "number", "line"])


def shingle_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ten-byte shingles of whole texts and the row of each."""
    count = np.maximum(np.diff(offsets) - SHINGLE + 1, 0)
    at = T.ranges(offsets[:-1], count)
    return _shingle_hashes(data)[at].astype(np.uint64), np.repeat(np.arange(len(count)), count)


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line that repeats an earlier one, exactly or with a similarity of ``threshold``.

    Takes ``doc_id`` (unique, long) and ``text``; all columns pass through with the new ``text``, and
    ``n_removed`` counts the lines taken out (a column of that name is replaced). Lines shorter than ``SHORTEST`` bytes
    repeat only exactly. Empty lines, null and empty texts stay as they are; a text whose lines all repeat becomes empty.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")
    shared = shared_keys(texts.mapInArrow(_send_bands(buckets), PAIRS)).distinct().checkpoint()
    lines = texts.mapInArrow(_list_lines, "doc_id long, number long, line long").checkpoint()
    place = F.struct("doc_id", "number")
    distinct = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("n")).checkpoint()
    # The texts of candidate lines come from the first document that holds them.
    wanted = shared.select(F.col("item").alias("line")).distinct().join(distinct, "line")
    wanted = wanted.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(F.col("first.number").alias("number"), "line")).alias("wanted"))
    broken = texts.join(wanted, "doc_id").select(F.split("text", "\n").alias("all"), F.explode("wanted").alias("w"))
    candidates = broken.select(F.col("w.line").alias("item"), F.get("all", F.col("w.number").cast("int")).alias("text")).checkpoint()
    groups = similar_groups(shared, candidates, shingle_lines, threshold)
    # Every line knows the place that its group keeps; lines that stand alone need no second look.
    grouped = distinct.join(groups.withColumnRenamed("item", "line"), "line", "left").withColumn("root", F.coalesce("root", "line"))
    kept = grouped.groupBy("root").agg(F.min("first").alias("keep"), F.sum("n").alias("all")).filter("all > 1")
    repeated = grouped.join(kept, "root").select("line", "keep")
    gone = lines.join(repeated, "line").filter(place != F.col("keep"))
    gone = gone.groupBy("doc_id").agg(F.sort_array(F.collect_list("number")).alias("_gone"))
    joined = docs.drop("n_removed").join(gone, "doc_id", "left")

    def up_to(number: Column, i: Column) -> Column:
        """Marks of the lines after the previous removed one, up to this one."""
        before = F.coalesce(F.get("_gone", i - 1), F.lit(-1))
        return F.concat(F.array_repeat(F.lit(False), (number - before - 1).cast("int")), F.array(F.lit(True)))

    # One mark per line keeps the work linear where thousands of a text's lines go.
    rest = F.zip_with(F.split("text", "\n"), F.flatten(F.transform("_gone", up_to)), lambda line, gone: F.when(~F.coalesce(gone, F.lit(False)), line))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    n = F.coalesce(F.size("_gone"), F.lit(0)).cast("long")
    return joined.withColumn("n_removed", F.when(F.col("_gone").isNull(), F.lit(0).cast("long")).otherwise(n)).withColumn("text", text).select(*[c for c in docs.columns if c != "n_removed"], "n_removed")


def line_deduplicated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that occur before, and how many each lost."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet")).select("doc_id", "n_removed", "text")
