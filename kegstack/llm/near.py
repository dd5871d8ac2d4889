"""Near-duplicate documents by consistent weighted sampling.

A document is the weighted set of its five-word shingles, weighted by term frequency times a flattened
inverse document frequency. Where many documents share a text, its shingles are common and those of each copy's
edits are rare; with nearly equal weights, the edits do not outweigh what the copies share. Improved consistent weighted sampling draws shingles so that two documents draw the
same one with a probability equal to their weighted Jaccard similarity. Bands of draws find candidates,
and the exact weighted similarity confirms them.

Document frequencies are counted over all documents in 2^20 hash buckets, a table of fixed size.
Shingles rarer than a bucket's background all weigh alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.llm import text as T
from kegstack.llm.shared import PAIRS, pack_pairs, shared_keys
from kegstack.llm.similar import similar_groups

WORDS = 5
BANDS, PER_BAND = 10, 3
#: How much more the rarest shingle weighs than one that every document holds.
RARE = 0.1
_BUCKETS, _SLICE = 1 << 20, 1 << 12
_CHUNK = 1 << 15


def shingle_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of five words and the row of each; a shorter text is one shingle."""
    folded = T.fold_case(data)
    start, end, row = T.words(folded, offsets)
    hashes = T.span_hashes(folded, start, end)
    keys, first = T.window_hashes(hashes, row, WORDS)
    count = np.bincount(row, minlength=len(offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < WORDS))
    if not len(short):
        return keys, row[first]
    begin = np.searchsorted(row, short)
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(WORDS - 1):
        has = count[short] > k
        whole[has] = T.mix(whole[has] * np.uint64(31) + hashes[begin[has] + k])
    return np.concatenate([keys, whole]), np.concatenate([row[first], short])


def _count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(_BUCKETS, dtype=np.int64)
    for block in T.blocks(batches, "text"):
        keys, rows = shingle_words(*T.text_bytes(block.column("text")))
        once = np.sort(rows.astype(np.int64) << 20 | (keys >> np.uint64(44)).astype(np.int64))
        once = once[np.concatenate([[True], once[1:] != once[:-1]])] if len(once) else once
        seen += np.bincount(once & (_BUCKETS - 1), minlength=_BUCKETS)
    if seen.any():
        yield _slices(seen.reshape(-1, _SLICE), range(_BUCKETS // _SLICE))


def _slices(counts: Iterable[np.ndarray], numbers: Iterable[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], ["slice", "counts"])


def _add_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
            total[number] = total.get(number, 0) + np.frombuffer(counts, dtype=np.int64)
    if total:
        yield _slices(total.values(), total.keys())


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """A weight from 1 to ``1 + RARE`` for each of the 2^20 hash buckets.

    It grows with ``ln(documents / documents with the bucket)``.
    """
    kind = "slice int, counts binary"
    rows = docs.select("text").mapInArrow(_count_buckets, kind).repartition("slice").mapInArrow(_add_slices, kind).collect()  # 8 MB at any size
    counts = np.zeros((_BUCKETS // _SLICE, _SLICE), dtype=np.int64)
    for r in rows:
        counts[r["slice"]] = np.frombuffer(r["counts"], dtype=np.int64)
    n = max(docs.count(), 2)
    return (1 + RARE * np.log(n / np.maximum(counts.ravel(), 1)) / np.log(n)).astype(np.float32)


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draws of gamma(2, 1), of the logarithm of gamma(2, 1), and of its products with uniforms, by 16 bits."""
    rng = np.random.default_rng(23)
    r = rng.gamma(2, 1, 1 << 16).astype(np.float32)
    return r, np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32), rng.random(1 << 16, dtype=np.float32)


def weighted_samples(keys: np.ndarray, rows: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """``BANDS * PER_BAND`` consistent samples per row, as 64-bit names; rows must be sorted."""
    r_table, c_table, b_table = _tables()
    seeds = np.random.default_rng(29).integers(1, 1 << 63, BANDS * PER_BAND, dtype=np.uint64)
    log = np.log(weights).astype(np.float32)
    first = np.searchsorted(rows, np.arange(n + 1))
    out = np.zeros((BANDS * PER_BAND, n), dtype=np.uint64)
    at = 0
    while at < n:
        to = max(int(np.searchsorted(first, first[at] + _CHUNK, side="right")) - 1, at + 1)
        s, e = first[at], first[to]
        has = np.flatnonzero(np.diff(first[at : to + 1]))
        starts, counts = first[at + has] - s, np.diff(first[at : to + 1])[has]
        for k in range(BANDS * PER_BAND if e > s else 0):
            h = (keys[s:e] ^ seeds[k]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(32)
            draws = h.view(np.uint16).reshape(-1, 4)
            r, beta, a = r_table[draws[:, 0]], b_table[draws[:, 1]], c_table[draws[:, 3]]
            t = np.floor(log[s:e] / r + beta)
            a -= r * (t - beta + 1)
            hit = np.flatnonzero(a == np.repeat(np.minimum.reduceat(a, starts), counts))[::-1]
            owner = np.searchsorted(starts, hit, side="right") - 1
            out[k, at + has[owner]] = T.mix(keys[s:e][hit] + t[hit].astype(np.int64).view(np.uint64))
        at = to
    return out


class _Weights:
    """The weight of a shingle from its bucket's document frequency."""

    def __init__(self, idf: np.ndarray) -> None:
        self.idf = idf

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self.idf[(keys >> np.uint64(44)).astype(np.int64)]


def _send_bands(weigh: _Weights, buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in T.blocks(batches, "text"):
            keys, rows = shingle_words(*T.text_bytes(block.column("text")))
            first, which = T.distinct(T.mix(keys + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
            count = np.bincount(which, minlength=len(first))
            order = np.argsort(rows[first], kind="stable")
            keys, rows, count = keys[first][order], rows[first][order], count[order]
            samples = weighted_samples(keys, rows, count * weigh(keys), block.num_rows)
            bands = np.zeros((BANDS, block.num_rows), dtype=np.uint64)
            for k, sample in enumerate(samples):
                bands[k // PER_BAND] = T.mix(bands[k // PER_BAND] + sample + np.uint64(k + 1))
            has = np.unique(rows)
            yield pack_pairs(bands[:, has].ravel(), np.tile(block.column("doc_id").to_numpy()[has], BANDS), buckets)

    return send


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id``: every document with the least id of its class of copies.

    Equal texts are one class, null and empty ones included. Different texts join a class if their
    weighted similarity to one of its texts reaches ``threshold``. ``doc_id`` must be unique and long.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("name"))
    copies = named.join(named.groupBy("name").agg(F.min("doc_id").alias("item")), "name").select("doc_id", "item").checkpoint()
    weigh = _Weights(inverse_frequencies(texts))
    shared = shared_keys(texts.mapInArrow(_send_bands(weigh, buckets), PAIRS))
    shared = shared.join(copies.filter("doc_id = item").select("item"), "item").select("key", "item").distinct().checkpoint()
    wanted = texts.withColumnRenamed("doc_id", "item").join(shared.select("item").distinct(), "item", "left_semi").checkpoint()
    groups = similar_groups(shared, wanted, shingle_words, threshold, weigh)
    return copies.join(groups, "item", "left").select("doc_id", F.coalesce("root", "item").alias("class_id"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
