"""Row numbers within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def rank_within(rows: DataFrame, group: str, order: Column, ties: list[str]) -> DataFrame:
    """Add ``r``, the row's number from 1 within its group, and ``n``, the group's size.

    ``order`` is a 64-bit hash: groups are cut into buckets by it, ranked inside each, and shifted
    by the buckets' counts. The input is read twice, so it should be cheap to compute. ``group``
    must not be null.
    """
    buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = rows.withColumn("_order", order).withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    whole = Window.partitionBy(group)
    counts = (
        tagged.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_c"))
        .select(group, "_bucket", (F.sum("_c").over(whole.orderBy("_bucket")) - F.col("_c")).alias("_before"), F.sum("_c").over(whole).alias("n"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy("_order", *ties))
    return tagged.join(counts, [group, "_bucket"]).withColumn("r", within + F.col("_before")).drop("_order", "_bucket", "_before")
