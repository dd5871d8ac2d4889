"""Catalog tables: create once with properties, publish atomically, read with a clear error.

Tables are external Parquet tables in the session catalog. ``publish`` writes a
result into a new folder under the table's root and then points the table at
it with one catalog update, so readers see the old rows or the new rows, never
a half-written table, and a failed write leaves the old rows readable. An empty
result is not published. Partitioned tables replace only the partitions present
in the new rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegstack import __version__
from kegstack.session import work_root

FORMAT_VERSION = "2"
VERSION_PROPERTY = "pipeline.version"


class TableMissingError(ValueError):
    """A table that a job reads does not exist."""


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def new_version(made_from: str = "") -> str:
    """A new folder name for a version of some data, ending in what it was made from."""
    return f"v-{uuid.uuid4().hex[:12]}" + (f"-from-{made_from}" if made_from else "")


def version(spark: SparkSession, name: str) -> tuple[str, str]:
    """The id of a table's current version, and what it was made from ('' if unknown or without a table)."""
    if not spark.catalog.tableExists(name):
        return "", ""
    own, _, made_from = table_location(spark, name).rstrip("/").rsplit("/", 1)[-1].partition("-from-")
    return own, made_from


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the database if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(namespace)}{where}")


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    version: str = __version__,
    partition_by: Iterable[str] = (),
    properties: Mapping[str, str] | None = None,
) -> bool:
    """Create an empty table at ``location`` with format and version properties, only if absent.

    Returns True when the table was created. An existing table is left exactly as it is.
    """
    if spark.catalog.tableExists(name):
        return False
    parts = list(partition_by)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    part_sql = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
    props = {"format-version": FORMAT_VERSION, VERSION_PROPERTY: version, **(properties or {})}
    prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote(name)} ({cols}) USING parquet{part_sql} "
        f"LOCATION '{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}' TBLPROPERTIES ({prop_sql})"
    )
    spark.sql(f"ALTER TABLE {quote(name)} SET TBLPROPERTIES ('table.root' = '{location.rstrip('/')}')")
    return True


def table_root(spark: SparkSession, name: str) -> str:
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()}
    if "table.root" in props:
        return props["table.root"]
    return table_location(spark, name).rsplit("/", 1)[0]


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise TableMissingError(f"table {name} has no location")


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    return [c.name for c in spark.catalog.listColumns(name) if c.isPartition]


def _arranged(spark: SparkSession, df: DataFrame, name: str, sort_by: Iterable[str], distribute: bool) -> DataFrame:
    """The table's columns of ``df``, dealt out by partition and ordered inside each file."""
    parts = partition_columns(spark, name)
    out = df.select(*[c.name for c in spark.catalog.listColumns(name)])
    if parts and distribute:
        out = out.repartition(*parts)
    sort_cols = [*parts, *sort_by]
    return out.sortWithinPartitions(*sort_cols) if sort_cols else out


def write_version(spark: SparkSession, df: DataFrame, name: str, sort_by: Iterable[str] = (), made_from: str = "") -> str:
    """Write rows as a new version of an unpartitioned table and return its folder; readers still see the old one."""
    target = f"{table_root(spark, name)}/{new_version(made_from)}"
    _arranged(spark, df, name, sort_by, False).write.mode("errorifexists").parquet(target)
    return target


def show_version(spark: SparkSession, name: str, folder: str) -> None:
    """Point a table at one of its versions, with one catalog update."""
    spark.sql(f"ALTER TABLE {quote(name)} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)


def publish(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    sort_by: Iterable[str] = (),
    distribute: bool = True,
    allow_empty: bool = False,
    made_from: str = "",
) -> bool:
    """Replace the table's rows with ``df``; returns False when ``df`` was empty and nothing changed.

    Rows are ordered by ``sort_by`` inside each written file (no global sort). A
    partitioned table's rows are first distributed by its partition columns, so
    each partition value is written by one task as one file; without partition
    columns the rows are written where they are, with no extra shuffle. With ``allow_empty`` an
    empty result empties an unpartitioned table, as merges need when the last row goes. ``made_from``
    becomes part of the new version's folder name, so the update that publishes rows also tells their origin.
    """
    parts = partition_columns(spark, name)
    if parts:
        return _overwrite_partitions(spark, _arranged(spark, df, name, sort_by, distribute), name, parts)
    target = write_version(spark, df, name, sort_by, made_from)
    if not allow_empty and spark.read.parquet(target).limit(1).count() == 0:
        return False
    show_version(spark, name, target)
    return True


def _overwrite_partitions(spark: SparkSession, out: DataFrame, name: str, parts: list[str]) -> bool:
    work_root(spark)
    staged = out.checkpoint(eager=True)
    if staged.limit(1).count() == 0:
        return False
    # For a catalog table Spark heeds only the session's setting, not the writer's option.
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        staged.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, before)
    spark.catalog.refreshTable(name)
    return True


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table; a missing table raises ``TableMissingError`` naming it (it is never created)."""
    if not spark.catalog.tableExists(name):
        raise TableMissingError(f"table {name} does not exist")
    return spark.table(name)


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """Tables of a namespace: ``(namespace, table_name, is_temporary)``."""
    return spark.sql(f"SHOW TABLES IN {quote(namespace)}").select(
        F.col("namespace"), F.col("tableName").alias("table_name"), F.col("isTemporary").alias("is_temporary")
    )


def describe(spark: SparkSession, name: str) -> DataFrame:
    """``(kind, name, value)``: each column with its type, each table property, and the table's root location."""
    cols = [("column", c.name, c.dataType) for c in spark.catalog.listColumns(name)]
    props = [
        ("property", r["key"], r["value"])
        for r in spark.sql(f"SHOW TBLPROPERTIES {quote(name)}").collect()
        if r["key"] != "table.root"
    ]
    loc = [("location", "location", table_root(spark, name))]
    return spark.createDataFrame(cols + props + loc, "kind string, name string, value string")


def columns(spark: SparkSession, name: str) -> DataFrame:
    """``(ordinal, col_name, data_type)`` of a table, in order."""
    rows = [(i + 1, c.name, c.dataType) for i, c in enumerate(spark.catalog.listColumns(name))]
    return spark.createDataFrame(rows, "ordinal int, col_name string, data_type string")
