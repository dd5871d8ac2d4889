"""Short codes for vectors: every part of a vector is replaced by the number of its nearest codebook entry.

The codebooks are found by k-means in whole numbers, so that results are equal on every machine. Each
round keeps, for every part, its closest entries with ordered lower bounds on their distances and
one outer bound for all other entries (Drake and Hamerly's adaptive bounds). Entries move little from round to
round, so most parts are settled by their bounds alone; only the others are compared, in integers.
How many entries a part remembers shrinks to what the last round has used.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.session import fresh_dir
from kegstack.sinks.folders import OwnFolders

#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Larger whole components count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 25
#: Added to or taken from every stored bound; covers all rounding.
_SLACK = 1e-3


def whole(vectors: np.ndarray) -> np.ndarray:
    """The vectors in whole numbers: ``floor(SCALE * x)``."""
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -LARGEST, LARGEST).astype(np.int64)


def cuts(width: int, parts: int) -> list[slice]:
    """Consecutive parts of a vector, equal if ``width`` can be divided."""
    return [slice(p * width // parts, (p + 1) * width // parts) for p in range(parts)]


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of each row of ``x`` to its own row of ``entries``, or to all of a shared list."""
    return ((x[:, None, :] - entries) ** 2).sum(axis=-1)


def _ordered(near: np.ndarray, squares: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` closest entries, ties to the lower number, and the distances of one more."""
    order = np.lexsort((near, squares), axis=-1)[:, : keep + 1]
    return np.take_along_axis(near, order, 1)[:, :keep], np.sqrt(np.take_along_axis(squares, order, 1).astype(np.float64))


def settle(x: np.ndarray, book: np.ndarray, near: np.ndarray | None, bounds: np.ndarray | None, moved: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each part's nearest entry; ``near[:, 0]`` of the result is exact, ties to the lower number.

    ``near`` are the entries remembered, nearest first. ``bounds`` holds an upper bound for the first,
    lower bounds for the others, in order, and the outer bound for all that are not remembered.
    ``moved`` says how far each entry has moved since. Also returns, for parts that had to be compared,
    the place in the old list where the new nearest stood (its length: not in it).
    """
    n, k = len(x), len(book)
    every = np.arange(k)
    if near is None:
        near, far = _ordered(np.broadcast_to(every, (n, k)), _squares(x, book), keep)
        return near.astype(np.uint8), _slack(_outer(far, keep, k)), np.zeros(0, dtype=np.int64)
    old = near.shape[1]
    near, upper = near.astype(np.int64), bounds[:, 0] + moved[near[:, 0]]
    lower = np.concatenate([bounds[:, 1:old] - moved[near[:, 1:]], bounds[:, old:] - moved.max()], axis=1)
    lower = np.minimum.accumulate(lower[:, ::-1], axis=1)[:, ::-1]  # ordered again
    outer = lower[:, -1]
    unsure = np.flatnonzero(upper >= lower[:, 0])
    new_near = near[:, :keep].copy()
    new_bounds = np.concatenate([upper[:, None], lower[:, : keep - 1], lower[:, keep - 1 : keep]], axis=1) + 0.0
    came = np.zeros(0, dtype=np.int64)
    if len(unsure):
        listed, far = _ordered(near[unsure], _squares(x[unsure], book[near[unsure]]), old)
        came = (near[unsure] == listed[:, :1]).argmax(axis=1)
        rest = np.minimum(far[:, min(keep, old - 1)], outer[unsure]) if keep < old else outer[unsure]
        new_near[unsure] = listed[:, :keep]
        new_bounds[unsure] = np.concatenate([far[:, :keep], rest[:, None]], axis=1)
        beyond = far[:, 0] + _SLACK >= outer[unsure]
        rows = unsure[beyond]
        if len(rows):
            came[beyond] = old
            found, far = _ordered(np.broadcast_to(every, (len(rows), k)), _squares(x[rows], book), keep)
            new_near[rows], new_bounds[rows] = found, _outer(far, keep, k)
    return new_near.astype(np.uint8), _slack(new_bounds), came


def _outer(far: np.ndarray, keep: int, k: int) -> np.ndarray:
    """Distances with an outer bound at the end: infinite if every entry is remembered."""
    return far if keep < k else np.concatenate([far, np.full((len(far), 1), np.inf)], axis=1)


def _slack(bounds: np.ndarray) -> np.ndarray:
    """Bounds as they are kept: the first rounded up, the others down."""
    out = bounds * (1 - 1e-6) - _SLACK
    out[:, 0] = bounds[:, 0] * (1 + 1e-6) + _SLACK
    return out.astype(np.float32)


def _fixed(values: np.ndarray) -> pa.Array:
    """One binary value per row of a matrix."""
    flat = np.ascontiguousarray(values).reshape(len(values), -1)
    size = flat.shape[1] * flat.itemsize
    return pa.Array.from_buffers(pa.binary(), len(flat), [None, pa.py_buffer(np.arange(len(flat) + 1, dtype=np.int32) * size), pa.py_buffer(flat)])


def _rows(column: pa.Array, dtype: type, *shape: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), *shape)


class _Round:
    """One pass over all vectors with fixed codebooks."""

    def __init__(self, books: np.ndarray, parts: int, moved: np.ndarray, old: int, keep: int) -> None:
        self.books, self.slices = books, cuts(books.shape[1], parts)
        self.moved, self.old, self.keep = moved, old, keep

    def _settled(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        x = _rows(batch.column("points"), np.int32, self.books.shape[1]).astype(np.int64)
        first = not self.old
        near = None if first else _rows(batch.column("near"), np.uint8, len(self.slices), self.old)
        bounds = None if first else _rows(batch.column("bounds"), np.float32, len(self.slices), self.old + 1).astype(np.float64)
        for p, s in enumerate(self.slices):
            state = (None, None) if first else (near[:, p], bounds[:, p])
            yield p, x[:, s], *settle(x[:, s], self.books[:, s], *state, self.moved[p], self.keep)

    def assign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows with new bounds; each batch's first row also has the batch's sums for the next codebooks."""
        k, parts = len(self.books), len(self.slices)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            near, bounds = np.empty((n, parts, self.keep), np.uint8), np.empty((n, parts, self.keep + 1), np.float32)
            sums, counts, places = np.zeros(self.books.shape), np.zeros((k, parts)), np.zeros(k + 1)
            for p, x, near[:, p], bounds[:, p], came in self._settled(batch):
                member = (near[:, p, 0] == np.arange(k)[:, None]).astype(np.float64)
                sums[:, self.slices[p]], counts[:, p] = member @ x, member.sum(axis=1)  # exact: far under 2^53
                places += np.bincount(came, minlength=k + 1)
            total = np.concatenate([sums.ravel(), counts.ravel(), places]).astype(np.int64)
            at = np.full(n + 1, len(total), dtype=np.int32)
            at[0] = 0
            sums_column = pa.ListArray.from_arrays(pa.array(at), pa.array(total))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], _fixed(near), _fixed(bounds), sums_column], ["vec_id", "label", "points", "near", "bounds", "sums"])

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, error = np.empty((batch.num_rows, len(self.slices)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for p, x, near, _, _ in self._settled(batch):
                code[:, p] = near[:, 0]
                error += ((x - self.books[:, self.slices[p]][near[:, 0]]) ** 2).sum(axis=1)
            text, width = code.tobytes().hex(), 2 * len(self.slices)
            codes = [text[i : i + width] for i in range(0, len(text), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes, pa.string()), pa.array(error)], ["vec_id", "label", "code", "error"])


def _points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
            points = whole(values.reshape(batch.num_rows, -1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], _fixed(points)], ["vec_id", "label", "points"])


def finite(vector: Column) -> Column:
    """Whether a vector is there and every component is a finite number."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(good, F.lit(False))


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Encode every vector, and return the codebooks: ``entries`` rows as wide as a vector, in whole numbers.

    Takes ``vec_id``, ``embedding`` (an array of numbers) and ``label``; other columns are ignored. Returns
    ``vec_id, label, code, error``: two hexadecimal digits per part, and the squared distance
    between the whole vector and its entries. Vectors that are not :func:`finite` take no part, nor do those
    whose length differs from the most common one. The codebooks start as the vectors with the smallest ids; fewer
    vectors than ``entries`` make shorter codebooks, none an empty result. Equal vectors get equal codes.
    """
    spark = vectors.sparkSession
    width = "label " + vectors.schema["label"].dataType.simpleString()
    valid = vectors.filter(finite(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    size = valid.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if not size or not size["d"]:
        return spark.createDataFrame([], f"vec_id long, {width}, code string, error long"), np.zeros((0, 0), np.int64)
    valid = valid.filter(F.size("embedding") == size["d"])
    books = whole(np.array([r["embedding"] for r in valid.orderBy("vec_id", "embedding").limit(entries).collect()]))
    k, moved = len(books), np.zeros((parts, len(books)))
    folders, root = OwnFolders(spark), fresh_dir(spark, "codes")
    rows = valid.mapInArrow(_points, f"vec_id long, {width}, points binary")
    state = f"vec_id long, {width}, points binary, near binary, bounds binary, sums array<long>"
    old, keep, before = 0, max(k // 2, 1), None
    for number in range(rounds):
        path = folders.made(f"{root}/{number}")
        rows.mapInArrow(_Round(books, parts, moved, old, keep).assign, state).write.parquet(path)
        written = spark.read.parquet(path)
        totals = written.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
        total = np.array([r["total"] for r in totals])  # one number per entry's component, however many vectors
        sums, counts, places = np.split(total, [books.size, books.size + k * parts])
        sums, counts = sums.reshape(books.shape), counts.reshape(k, parts)
        new, moved = books.copy(), np.zeros((parts, k))
        for p, s in enumerate(cuts(books.shape[1], parts)):
            used = counts[:, p] > 0
            new[used, s] = sums[used, s] // counts[used, p, None]
            moved[p] = np.sqrt(((new[:, s] - books[:, s]) ** 2).sum(axis=1).astype(np.float64)) + _SLACK
        if before:
            folders.remove(before)
        # Remember as many entries as gave nearly all parts their new nearest one.
        found = np.cumsum(places[:keep])
        enough = int(np.searchsorted(found, 0.99 * found[-1])) + 1 if found[-1] else keep
        old, keep = keep, min(keep, max(enough, 2))
        books, rows, before = new, written.drop("sums"), path
    return rows.mapInArrow(_Round(books, parts, moved, old, keep).encode, f"vec_id long, {width}, code string, error long"), books


def books_digest(books: np.ndarray, parts: int) -> str:
    """SHA-256 of all components in decimal, by part, entry and place within the part, joined by commas."""
    numbers = [str(v) for s in cuts(books.shape[1], parts) for v in books[:, s].ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings in 8 parts of 16 entries, with the summed error of each label."""
    coded, books = compress(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    both = coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return both.select("vec_id", "code", "error", "label_error", F.lit(books_digest(books, 8)).alias("codebooks_sha256"))
