"""Grouped-count reports over the clean listings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reports the report layer publishes by default: report name to column.
DEFAULT_REPORTS = {"type": "brewery_type", "country": "country"}


def count_by(df: DataFrame, *dims: str) -> DataFrame:
    """Rows per distinct value of ``dims``; NULL is a group of its own. Partial + final aggregate."""
    return df.groupBy(*dims).agg(F.count(F.lit(1)).alias("count"))


def report_set(df: DataFrame, reports: Mapping[str, str] | None = None) -> DataFrame:
    """Several named grouped counts from one scan: rows ``(report, value, count)``.

    Each input row is fanned out once per report with ``stack``, then a single
    aggregation counts all reports together. No row mixes two columns and no
    rolled-up total appears, so a NULL value is always a real NULL.
    """
    reports = dict(reports or DEFAULT_REPORTS)
    args = ", ".join(f"'{name}', CAST(`{col}` AS STRING)" for name, col in reports.items())
    fanned = df.selectExpr(f"stack({len(reports)}, {args}) AS (report, value)")
    return fanned.groupBy("report", "value").agg(F.count(F.lit(1)).alias("count"))


def split_reports(rows: DataFrame, reports: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Split ``report_set`` rows into one ``(column, count)`` DataFrame per report."""
    reports = dict(reports or DEFAULT_REPORTS)
    return {
        name: rows.filter(F.col("report") == name).select(F.col("value").alias(col), "count")
        for name, col in reports.items()
    }
