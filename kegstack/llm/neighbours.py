"""Approximate nearest neighbours by permutation: vectors that see the pivots in a similar order are near.

Every vector is described by its nearest pivots, nearest first, and posted in those pivots'
inverted files with its rank there. A query reads the files of its own nearest pivots, sums the
footrule distance between the two orders, and compares the closest share of the rows exactly.

Rows and queries are cut into blocks by hash, and every pair of blocks is one piece of work of
bounded memory. Pivots come from a bounded sample; every row is indexed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Pivots used, and the rows they are picked from.
PIVOTS, SAMPLE = 128, 512
#: Nearest pivots that describe a vector.
PREFIX = 32
#: Share of a block's rows that is compared exactly, and how many at least.
SHARE, LEAST = 0.4, 400
ROWS, QUERIES = 16384, 1024


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, not all zero, every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :PREFIX]


def search_block(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, the ids and inner products of the ``k`` nearest rows found, nearest first."""
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    seen = _nearest_pivots(rows, pivots)
    width = seen.shape[1]
    posted = np.argsort(seen.ravel(), kind="stable")
    cuts = np.searchsorted(seen.ravel()[posted], np.arange(len(pivots) + 1))
    files = [(posted[a:b] // width, posted[a:b] % width) for a, b in zip(cuts[:-1], cuts[1:])]
    ranks = np.arange(width)
    take = min(max(int(SHARE * len(ids)), LEAST, 4 * k), len(ids))
    for query_id, query, near in zip(query_ids, queries, _nearest_pivots(queries, pivots)):
        # A pivot both see lowers the footrule distance by twice this from that of two orders without a common pivot.
        closer = np.zeros(len(ids), dtype=np.int32)
        for rank, pivot in enumerate(near):
            at, r = files[pivot]
            closer[at] += (width - np.maximum(ranks, rank)).astype(np.int32)[r]
        closer[ids == query_id] = -1
        limit = np.partition(closer, len(ids) - take)[len(ids) - take]
        sure = np.flatnonzero(closer > limit)
        found = np.concatenate([sure, np.flatnonzero(closer == limit)[: take - len(sure)]])
        found = found[closer[found] >= 0]
        score = (rows[found] * query).sum(axis=1)
        best = np.lexsort((ids[found], -score))[:k]
        yield ids[found][best], score[best]


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    both = column.flatten()
    ids, vectors = both.field("id").to_numpy(), both.field("v").flatten().to_numpy(zero_copy_only=False)
    return ids, vectors.astype(np.float64).reshape(len(ids), -1)


def _search(pivots: np.ndarray, k: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, rows = _matrix(batch.column("rows").slice(i, 1))
                query_ids, queries = _matrix(batch.column("queries").slice(i, 1))
                found = list(search_block(ids, rows, query_ids, queries, pivots, k))
                counts = [len(x) for x, _ in found]
                columns = [np.repeat(query_ids, counts), np.concatenate([x for x, _ in found]), np.concatenate([s for _, s in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row.

    Takes ``vec_id`` (unique) and ``embedding``, an array of numbers. Returns ``query_id, rank, vec_id, score``,
    ties by smaller id; a query never finds itself. Rows that are not :func:`usable`, and rows
    whose length differs from the most common one, take no part.
    """
    spark = vectors.sparkSession
    valid = vectors.filter(usable(F.col("embedding"))).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("v"), is_query.alias("q"))
    sizes = valid.groupBy(F.size("v").alias("d")).agg(F.count("*").alias("n"), F.count_if("q").alias("q")).orderBy(F.desc("n"), F.desc("d")).first()
    if not sizes or not sizes["q"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.filter(F.size("v") == sizes["d"])
    sample = np.array([r["v"] for r in valid.orderBy(F.xxhash64(F.lit(5), "id"), "id").limit(SAMPLE).collect()], dtype=np.float64)
    pivots = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])][:PIVOTS]
    blocks, groups = -(-sizes["n"] // ROWS), -(-sizes["q"] // QUERIES)

    def cut(rows: DataFrame, own: str, n: int, other: str, m: int, name: str) -> DataFrame:
        packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias(own)).agg(F.collect_list(F.struct("id", "v")).alias(name))
        return packed.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    pairs = cut(valid, "block", blocks, "part", groups, "rows").join(
        cut(valid.filter("q"), "part", groups, "block", blocks, "queries"), ["block", "part"]
    )
    found = pairs.select("rows", "queries").mapInArrow(_search(pivots, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, searched among all."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
