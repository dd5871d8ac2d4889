"""Drop redelivered change events so each edit reaches downstream readers once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def dedup_edits(edits: DataFrame, delay: str = "7 days") -> DataFrame:
    """Keep the first delivery of each edit_id; its state expires once arrival time passes the watermark."""
    return edits.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["edit_id"])


def start_dedup_stream(edits: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append deduplicated edits to Parquet files; the file sink's log makes output exactly-once."""
    return (
        dedup_edits(edits)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .start()
    )
