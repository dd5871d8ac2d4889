"""Windowed counts over streams with watermarks: edits per hour, fetch failures per ten minutes.

Counts run in update mode: every batch emits the windows it changed, and the
sink replaces those windows' rows, so the table always holds the current count
of every window. Rows later than the watermark would be dropped; the state of a
window is released once the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kegstack.functions.text import normalize_op
from kegstack.operators.ingest import is_ok
from kegstack.streaming.merge import upsert


def edit_windows(edits: DataFrame, delay: str = "7 days") -> DataFrame:
    """Hourly windows of change time: distinct edits, upserts and deletes."""
    deduped = edits.withWatermark("changed_at", delay).dropDuplicatesWithinWatermark(["edit_id"])
    op = normalize_op("op")
    counts = deduped.groupBy(F.window("changed_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_if(op == "upsert").alias("upserts"),
        F.count_if(op == "delete").alias("deletes"),
    )
    return counts.select(F.col("window.start").alias("window_start"), "edits", "upserts", "deletes")


def fetch_error_windows(pages: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Ten-minute windows of request time per run: requests (one per run, attempt, page) and failures."""
    deduped = pages.withWatermark("requested_at", delay).dropDuplicatesWithinWatermark(["run_id", "attempt", "page"])
    counts = deduped.groupBy("run_id", F.window("requested_at", "10 minutes")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~is_ok("status")).alias("failures")
    )
    return counts.select("run_id", F.col("window.start").alias("window_start"), "requests", "failures")


def start_window_stream(
    spark: SparkSession, counts: DataFrame, keys: list[str], table: str, root: str, checkpoint: str
) -> StreamingQuery:
    """Run a windowed count in update mode, upserting changed windows into ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(spark, table, batch, keys, f"{root}/windows")

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .start()
    )
