"""The landing area: raw reply bodies as text lines, replaced atomically or appended.

Landed lines live in version folders under a landing root. A text table in the
catalog points at the current version. Replacing writes a new version folder and
then moves the pointer in one catalog update, so a landing that fails part way
leaves the previous lines readable, and folders beside the landing root are
never touched. Appending adds files with new, unique names to the current
version, so earlier lines are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.sinks.tables import ensure_namespace, new_version, quote, show_version, table_location


def ensure_landing(spark: SparkSession, name: str, root: str) -> None:
    """Create the landing table if absent, with a first version that holds no lines."""
    if not spark.catalog.tableExists(name):
        show_landed(spark, name, write_landed(spark, spark.createDataFrame([], "body string"), root))


def write_landed(spark: SparkSession, lines: DataFrame, root: str, made_from: str = "") -> str:
    """Write a ``body`` column as a new version of the landed lines and return its folder; readers still see the old one."""
    target = f"{root.rstrip('/')}/{new_version(made_from)}"
    lines.select(F.col("body").alias("value")).write.mode("errorifexists").text(target)
    return target


def show_landed(spark: SparkSession, name: str, folder: str) -> None:
    """Point the landing table at a version, with one catalog update; create the table if absent."""
    if spark.catalog.tableExists(name):
        show_version(spark, name, folder)
    else:
        ensure_namespace(spark, name.split(".")[0])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(name)} (value string) USING text LOCATION '{folder}'")


def landed_location(spark: SparkSession, name: str) -> str:
    """Folder of the current landed version."""
    return table_location(spark, name)


def land_lines(spark: SparkSession, lines: DataFrame, name: str, root: str, replace: bool, made_from: str = "") -> None:
    """Land a ``body`` column as lines: a new version (replace) or more files in the current one (append).

    A new version's folder name ends in ``made_from``.
    """
    if replace:
        show_landed(spark, name, write_landed(spark, lines, root, made_from))
        return
    ensure_landing(spark, name, root)
    lines.select(F.col("body").alias("value")).write.mode("append").text(landed_location(spark, name))
    spark.catalog.refreshTable(name)


def read_lines(spark: SparkSession, name: str) -> DataFrame:
    """The current landed lines as ``body``."""
    return spark.read.text(landed_location(spark, name)).select(F.col("value").alias("body"))
