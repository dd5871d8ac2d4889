"""Keep per-job run history current while Spark event logs are being written.

A job shows up as 'running' when its start line arrives and takes its end,
outcome and error when the end line arrives, in the same or a later batch.
Start and end facts are merged per (log, job) by taking each field from
whichever event carries it, so batch boundaries and replays do not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kegstack.sinks.buckets import ensure_buckets, merge_rows
from kegstack.sources.eventlog import epoch_ms, event_is, parse_events


def job_facts(lines: DataFrame) -> DataFrame:
    """Start and end facts of jobs from event-log lines; other fields NULL."""
    ev = parse_events(lines).filter("valid")
    starts = ev.filter(event_is("JobStart")).select(
        "log_name",
        F.col("e.`Job ID`").alias("job_id"),
        F.col("e.Properties").getItem("run.id").try_cast("bigint").alias("run_id"),
        epoch_ms("e.`Submission Time`").alias("started_at"),
        F.lit(True).alias("has_start"),
        F.lit(None).cast("timestamp").alias("ended_at"),
        F.lit(None).cast("string").alias("result"),
        F.lit(None).cast("string").alias("error"),
    )
    ends = ev.filter(event_is("JobEnd")).select(
        "log_name",
        F.col("e.`Job ID`").alias("job_id"),
        F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("timestamp").alias("started_at"),
        F.lit(False).alias("has_start"),
        epoch_ms("e.`Completion Time`").alias("ended_at"),
        F.col("e.`Job Result`.Result").alias("result"),
        F.col("e.`Job Result`.Exception.Message").alias("error"),
    )
    return starts.unionByName(ends)


def combine(facts: DataFrame) -> DataFrame:
    """One row per (log, job) with every known fact."""
    return facts.groupBy("log_name", "job_id").agg(
        F.max("run_id").alias("run_id"),
        F.max("started_at").alias("started_at"),
        F.max("has_start").alias("has_start"),
        F.max("ended_at").alias("ended_at"),
        F.max("result").alias("result"),
        F.max("error").alias("error"),
    )


def history_view(facts: DataFrame) -> DataFrame:
    """Run-history rows from combined facts: only jobs whose start has arrived."""
    outcome = (
        F.when(F.col("result") == "JobSucceeded", "succeeded")
        .when(F.col("result") == "JobFailed", "failed")
        .when(F.col("result").isNull(), "running")
        .otherwise(F.lower("result"))
    )
    return facts.filter("has_start").select(
        "log_name", "job_id", "run_id", "started_at", "ended_at", outcome.alias("outcome"),
        F.when(F.col("result") == "JobFailed", F.col("error")).alias("error"),
    )


def start_history_stream(
    spark: SparkSession, lines: DataFrame, facts_table: str, root: str, checkpoint: str
) -> StreamingQuery:
    """Merge each batch of log lines into the per-job facts table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        new = combine(job_facts(batch))
        ensure_buckets(spark, facts_table, new.schema, f"{root}/jobs")
        merge_rows(spark, facts_table, new, ["log_name", "job_id"], lambda old: combine(old.unionByName(new)))

    return lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).start()
