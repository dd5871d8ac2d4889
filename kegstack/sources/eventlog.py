"""Read Spark event-log lines (one JSON event per line) into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegstack.functions.text import is_json

# The event fields the history queries use; anything else in a line is ignored.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("Event", T.StringType()),
        T.StructField("App ID", T.StringType()),
        T.StructField("Timestamp", T.LongType()),
        T.StructField("Job ID", T.LongType()),
        T.StructField("Submission Time", T.LongType()),
        T.StructField("Completion Time", T.LongType()),
        T.StructField("Properties", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "Job Result",
            T.StructType(
                [
                    T.StructField("Result", T.StringType()),
                    T.StructField("Exception", T.StructType([T.StructField("Message", T.StringType())])),
                ]
            ),
        ),
        T.StructField("Stage IDs", T.ArrayType(T.LongType())),
        T.StructField("Stage ID", T.LongType()),
        T.StructField("Task End Reason", T.StructType([T.StructField("Class Name", T.StringType())])),
        T.StructField(
            "Task Info",
            T.StructType(
                [
                    T.StructField("Launch Time", T.LongType()),
                    T.StructField("Finish Time", T.LongType()),
                    T.StructField("Host", T.StringType()),
                    T.StructField("Failed", T.BooleanType()),
                ]
            ),
        ),
        T.StructField(
            "Task Metrics",
            T.StructType(
                [T.StructField("Input Metrics", T.StructType([T.StructField("Records Read", T.LongType())]))]
            ),
        ),
        T.StructField(
            "Stage Info",
            T.StructType(
                [
                    T.StructField("Stage ID", T.LongType()),
                    T.StructField("Number of Tasks", T.LongType()),
                    T.StructField("Failure Reason", T.StringType()),
                ]
            ),
        ),
    ]
)


def parse_events(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("log_name", "line_no")) -> DataFrame:
    """Parse each line; ``valid`` is false for lines that are not JSON (a crashed log's last line)."""
    return lines.select(
        *keep,
        is_json(line).alias("valid"),
        F.from_json(F.col(line), EVENT_SCHEMA).alias("e"),
    )


def event_is(name: str):
    return F.col("e.Event") == F.lit(f"SparkListener{name}")


def epoch_ms(col: str):
    return F.timestamp_millis(F.col(col))
