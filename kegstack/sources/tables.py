"""Read the input tables (one Parquet dataset per table) from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Spark prunes columns and pushes filters to the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
