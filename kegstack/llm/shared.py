"""Finding keys that several items share, for many keys per item.

Pairs of key and item travel packed in binary rows, one per block of items and bucket of keys, so a
billion pairs are a few million rows. Within a block, items between the least and the greatest of a key
already know that the key is shared: they are sent on spread by item, and a key that a large part
of all items share brings at most two entries per block to its task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kegstack.llm import text as T

PAIRS = "bucket int, known boolean, keys binary, items binary"


def parts(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers by bucket of their key."""
    bucket = ((keys >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    if len(found):
        yield from zip(found.tolist(), np.split(order, starts[1:]))


def to_planes(values: np.ndarray) -> bytes:
    """The first bytes of all 64-bit values, then all second ones and so on: ordered or small values compress far better."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


def pack_pairs(keys: np.ndarray, items: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows of ``PAIRS`` for 64-bit keys and their items."""
    order = np.argsort(keys)
    head = np.ones(len(keys), dtype=bool)
    head[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.flatnonzero(head)
    counts = np.diff(np.append(first, len(order)))
    known = np.zeros(len(keys), dtype=bool)
    if (counts > 2).any():
        own = items[order]
        ends = np.repeat(np.minimum.reduceat(own, first), counts) == own
        ends |= np.repeat(np.maximum.reduceat(own, first), counts) == own
        known[order] = ~ends
    out = []
    for flag in (False, True):
        at = order[known[order] == flag]
        spread = T.mix(items[at].view(np.uint64)) if flag else keys[at]
        out += [(b, flag, to_planes(keys[at[p]]), to_planes(items[at[p]])) for b, p in parts(spread, buckets)]
    kinds = (pa.int32(), pa.bool_(), pa.binary(), pa.binary())
    columns = zip(*out) if out else ([], [], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["bucket", "known", "keys", "items"])


def by_item(items: np.ndarray, values: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per item with its values packed."""
    if not len(items):
        return
    order = np.argsort(items, kind="stable")
    items, values = items[order], np.ascontiguousarray(values[order])
    first = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
    width = values.dtype.itemsize * (values.size // len(values))
    offsets = (np.append(first, len(items)) * width).astype(np.int64)
    packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    yield pa.RecordBatch.from_arrays([pa.array(items[first]), packed.cast(pa.binary())], names)


def _keep_shared(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    keys, items = [], []
    for batch in batches:
        for known, k, i in zip(*(batch.column(c).to_pylist() for c in ("known", "keys", "items"))):
            k, i = from_planes(k, np.uint64), from_planes(i, np.int64)
            if known:
                yield i, k
            else:
                keys.append(k)
                items.append(i)
    if not keys:
        return
    keys, items = np.concatenate(keys), np.concatenate(items)
    order = np.argsort(keys)
    keys, items = keys[order], items[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    shared = np.minimum.reduceat(items, first) < np.maximum.reduceat(items, first)
    at = np.repeat(shared, np.diff(np.append(first, len(keys))))
    yield items[at], keys[at]


def _deal(buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send shared keys on, in one row per bucket of items; half of a key's bits are enough to know it again within an item."""

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, keys in _keep_shared(batches):
            out = []
            for b, p in parts(T.mix(items.view(np.uint64)), buckets):
                p = p[np.argsort(items[p], kind="stable")]
                first = np.flatnonzero(np.concatenate([[True], items[p[1:]] != items[p[:-1]]]))
                counts = np.diff(np.append(first, len(p))).astype(np.int32)
                out.append((b, items[p[first]].tobytes(), counts.tobytes(), (keys[p] >> np.uint64(32)).astype(np.uint32).tobytes()))
            if out:
                kinds = (pa.int32(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["bucket", "items", "counts", "keys"])

    return deal


def _gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    items, keys = [], []
    for batch in batches:
        for i, n, k in zip(*(batch.column(c).to_pylist() for c in ("items", "counts", "keys"))):
            items.append(np.repeat(np.frombuffer(i, dtype=np.int64), np.frombuffer(n, dtype=np.int32)))
            keys.append(np.frombuffer(k, dtype=np.uint32))
    if items:
        yield from by_item(np.concatenate(items), np.concatenate(keys), ["item", "keys"])


def _flat(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for items, keys in _keep_shared(batches):
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(items)], ["key", "item"])


def shared_keys(pairs: DataFrame) -> DataFrame:
    """``key, item`` of the pairs whose key belongs to at least two items."""
    dealt = pairs.repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "bucket")
    return dealt.mapInArrow(_flat, "key long, item long")


def shared_keys_by_item(pairs: DataFrame) -> DataFrame:
    """``item, keys``: one row per item with the upper 32 bits of each of its shared keys, packed."""
    buckets = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pairs.repartition(buckets, "bucket").mapInArrow(_deal(buckets), "bucket int, items binary, counts binary, keys binary")
    return dealt.repartition(buckets, "bucket").mapInArrow(_gather, "item long, keys binary")
