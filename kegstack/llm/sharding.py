"""Mixture-preserving shards: each shard holds every source in the corpus's proportions.

Rows are put in a seeded random order within their source, and the ``r``-th of a source's ``n``
rows gets the fractional rank ``(2r - 1) / 2n``. Sorted by that rank the sources interleave
evenly, so cutting the sequence into equal runs gives shards with the same mixture.

Both orders are numbered without a global window: rows are ranked inside many small buckets,
and the buckets' offsets come from their counts. A source with most of the rows is spread over
all buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kegstack.llm.ranks import rank_within


def mix_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps) to every row.

    Shard sizes differ by at most one row; with fewer rows than shards some stay empty. A null
    source is a source of its own. Rows with equal keys keep separate places. Columns named ``shard`` or ``slot``
    are replaced; all others pass through. The result depends on the rows and ``seed`` only.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stratum = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    tagged = rows.select(F.struct(*names).alias("row"), stratum.alias("s"), F.col(key).alias("k"))
    ranked = rank_within(tagged, "s", F.xxhash64(F.lit(seed), F.col("k").cast("string")), ["k"])
    # Bucket g holds the ranks from g / buckets on; how many rows lie before it follows from the sources' sizes.
    sizes = tagged.groupBy("s").agg(F.count("*").alias("n"))
    starts = (
        sizes.withColumn("g", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        .groupBy(F.col("g").cast("long").alias("g"))
        .agg(F.sum(F.expr(f"(2 * n * g + {buckets - 1}) div {2 * buckets}")).alias("start"), F.sum("n").alias("total"))
    )
    spot = Window.partitionBy("g").orderBy(F.expr("(2 * r - 1) / (2 * n)"), "s", "r")
    placed = (
        ranked.withColumn("g", F.expr(f"((2 * r - 1) * {buckets}) div (2 * n)"))
        .join(starts, "g")
        .withColumn("p", F.row_number().over(spot) - 1 + F.col("start"))
        .withColumn("shard", F.expr(f"(p * {shards}) div total"))
    )
    slot = F.expr(f"p - (shard * total + {shards - 1}) div {shards}")
    return placed.select("row.*", F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def mixed_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every document to one of 40 shards that all match the corpus's mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return mix_shards(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
