"""The three layers as jobs, and the queries that run them.

* landing: keep a run's page replies under the landing rules and write them as
  raw lines (one reply body per line), replacing or appending;
* cleaning: read every landed line with the fixed schema, trim, cast, keep one
  row per id, and publish the clean table (rows ordered by country per file);
* reports: count clean rows per brewery type and per country and publish each
  count as its own table.

Layers pass data only through storage, so each can run alone. ``refresh`` runs
them in order on one session; an exception stops the later layers and leaves
their tables as they were. Each run of a query below uses a new namespace and a
new folder under the session's work root, so reruns never see each other.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack import __version__
from kegstack.operators import clean as clean_ops
from kegstack.operators import edits as edit_ops
from kegstack.operators import reports as report_ops
from kegstack.operators.purge import purge_records
from kegstack.plans.ingest import ingest_resume, kept_requests, landed_pages, resume_gaps
from kegstack.plans.listings import (
    landed_latest_per_id,
    landed_records,
    quarantine_reasons,
    run_snapshot,
    run_snapshots,
    run_times,
    silver_rows,
)
from kegstack.schema import CLEAN_RECORD, VALUE_FIELDS
from kegstack.session import fresh_dir, fresh_namespace
from kegstack.sinks import landing, tables
from kegstack.sinks.buckets import ensure_buckets, merge_rows
from kegstack.sources.pages import read_landed
from kegstack.sources.tables import load

LAYERS = ("landing", "cleaning", "reports")


@dataclasses.dataclass(frozen=True)
class Settings:
    """Where a refresh reads and writes; every name and path is given by the caller."""

    tables_dir: str
    root: str
    namespace: str
    clean_table: str = "clean_listing"
    report_prefix: str = "report_listing"
    replace: bool = True
    version: str = __version__
    reports: tuple[tuple[str, str], ...] = tuple(report_ops.DEFAULT_REPORTS.items())

    @property
    def landing_root(self) -> str:
        return f"{self.root}/landing/listings"

    @property
    def landing_namespace(self) -> str:
        return f"{self.namespace}_landing"

    @property
    def landing_table(self) -> str:
        return f"{self.landing_namespace}.landed_lines"

    @property
    def clean_name(self) -> str:
        return f"{self.namespace}.{self.clean_table}"

    def report_name(self, report: str) -> str:
        return f"{self.namespace}.{self.report_prefix}_{report}"


def new_settings(spark: SparkSession, tables_dir: str, label: str = "refresh", **kw) -> Settings:
    """Settings with a new root folder and namespace for one run of a query."""
    return Settings(tables_dir=tables_dir, root=fresh_dir(spark, label), namespace=fresh_namespace(label), **kw)


# Landing


def land(spark: SparkSession, settings: Settings, run_id: int, replace: bool | None = None) -> None:
    """Land one run's kept pages as raw lines.

    The kept pages are computed from the complete fetch data before anything is
    written. With replace on they become a new landed version that takes over in
    one catalog update; with replace off they are appended under new file names.
    """
    replace = settings.replace if replace is None else replace
    pages = landed_pages(spark, settings.tables_dir, run_id).select("body")
    _prepare(spark, settings)
    landing.land_lines(spark, pages, settings.landing_table, settings.landing_root, replace, f"run-{run_id}")


def _prepare(spark: SparkSession, settings: Settings) -> None:
    """Create the namespaces: one for the published tables, one for the landing pointer."""
    tables.ensure_namespace(spark, settings.namespace, f"{settings.root}/catalog")
    tables.ensure_namespace(spark, settings.landing_namespace, f"{settings.root}/catalog_landing")


def landing_path(spark: SparkSession, settings: Settings) -> str:
    """Folder of the currently landed lines."""
    _prepare(spark, settings)
    landing.ensure_landing(spark, settings.landing_table, settings.landing_root)
    return landing.landed_location(spark, settings.landing_table)


def read_landed_lines(spark: SparkSession, settings: Settings) -> DataFrame:
    """The landed lines read back as text, one row per line."""
    return landing.read_lines(spark, settings.landing_table)


# Cleaning


def clean_listings(spark: SparkSession, path: str) -> DataFrame:
    """Clean rows from landed lines: fixed schema, trim, lenient cast, one deterministic row per id."""
    records = read_landed(spark, path)
    return clean_ops.dedup_by_key(clean_ops.clean_records(records), ["id"])


def clean(spark: SparkSession, settings: Settings, allow_empty: bool = False) -> bool:
    """Publish the clean table from every landed line; False when there was nothing to publish.

    With ``allow_empty``, no rows empty the table.
    """
    rows = clean_listings(spark, landing_path(spark, settings))
    tables.ensure_namespace(spark, settings.namespace, f"{settings.root}/catalog")
    tables.ensure_table(
        spark, settings.clean_name, CLEAN_RECORD, f"{settings.root}/clean/{settings.clean_table}", settings.version
    )
    made_from, _ = tables.version(spark, settings.landing_table)
    return tables.publish(spark, rows, settings.clean_name, sort_by=["country"], allow_empty=allow_empty, made_from=made_from)


# Reports


def report(spark: SparkSession, settings: Settings, allow_empty: bool = False) -> None:
    """Publish one table per report from one read of the clean table (which must exist)."""
    rows = tables.read_table(spark, settings.clean_name)
    reports = dict(settings.reports)
    made_from, _ = tables.version(spark, settings.clean_name)
    counted = report_ops.report_set(rows, reports).checkpoint(eager=True)
    for name, df in report_ops.split_reports(counted, reports).items():
        table = settings.report_name(name)
        schema = df.schema
        tables.ensure_table(spark, table, schema, f"{settings.root}/reports/{settings.report_prefix}_{name}", settings.version)
        tables.publish(spark, df, table, allow_empty=allow_empty, made_from=made_from)


def read_reports(spark: SparkSession, settings: Settings) -> DataFrame:
    """All report tables as ``(report, value, count)`` rows."""
    parts = []
    for name, col in settings.reports:
        t = tables.read_table(spark, settings.report_name(name))
        parts.append(t.select(F.lit(name).alias("report"), F.col(col).cast("string").alias("value"), "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Whole refresh


def _done(spark: SparkSession, settings: Settings, run_id: int, layer: str) -> bool:
    """Whether the layer's current output was made from this run's landing, or from the current input."""
    if layer == "landing":
        return tables.version(spark, settings.landing_table)[1] == f"run-{run_id}"
    if layer == "cleaning":
        made, source = [settings.clean_name], settings.landing_table
    else:
        made, source = [settings.report_name(name) for name, _ in settings.reports], settings.clean_name
    current = tables.version(spark, source)[0]
    return all(tables.version(spark, name)[1] == current for name in made)


def datasets(settings: Settings, layer: str) -> tuple[list[str], list[str]]:
    """The names of the datasets that a layer reads and writes."""
    reports = [name for name, _ in settings.reports]
    return {"landing": (["source"], ["landed"]), "cleaning": (["landed"], ["clean"]), "reports": (["clean"], reports)}[layer]


@contextmanager
def job_properties(spark: SparkSession, layer: str, settings: Settings, run_id: int | None) -> Iterator[None]:
    """Spark jobs started inside carry the run, the layer and its datasets, so event logs tell the lineage."""
    inputs, outputs = datasets(settings, layer)
    told = {
        "spark.job.description": f"{layer} of run {run_id}" if run_id is not None else layer,
        "run.id": None if run_id is None else str(run_id),
        "lineage.inputs": ",".join(inputs),
        "lineage.outputs": ",".join(outputs),
    }
    context = spark.sparkContext
    before = {key: context.getLocalProperty(key) for key in told}
    try:
        for key, value in told.items():
            context.setLocalProperty(key, value)
        yield
    finally:
        for key, value in before.items():
            context.setLocalProperty(key, value)


def run_layer(spark: SparkSession, settings: Settings, layer: str, run_id: int | None = None) -> bool:
    """Run one named layer ('landing', 'cleaning', 'reports') or 'all' three in order.

    Returns False if the (last) layer had nothing to publish.
    """
    if layer == "all":
        return [run_layer(spark, settings, name, run_id) for name in LAYERS][-1]
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; use one of {LAYERS} or 'all'")
    if layer == "landing" and run_id is None:
        raise ValueError("the landing layer needs a run_id")
    with job_properties(spark, layer, settings, run_id):
        if layer == "cleaning":
            return clean(spark, settings)
        land(spark, settings, run_id) if layer == "landing" else report(spark, settings)
        return True


def refresh(spark: SparkSession, settings: Settings, run_id: int) -> None:
    """Landing, cleaning and reports for one run, in order; a failure stops the rest."""
    run_layer(spark, settings, "all", run_id)


def restart(spark: SparkSession, settings: Settings, run_id: int) -> None:
    """Finish a stopped refresh that replaces the landed data: redo only the layers whose output is missing.

    One catalog update publishes a version and says what it was made from, so a stop never leaves a
    half-written table or a finished one that looks unfinished. Refreshes of other runs in between
    count: their output is not this run's. (Lines appended by hand to a landed version go unnoticed.) Once a layer is redone, all later layers are redone too.
    """
    if not settings.replace:
        raise ValueError("only refreshes that replace the landed data can be restarted")
    redo = False
    for layer in LAYERS:
        if redo or not _done(spark, settings, run_id, layer):
            redo = True
            run_layer(spark, settings, layer, run_id)


def latest_run(spark: SparkSession, tables_dir: str) -> int:
    """The newest run (by its time) that the landing rules accept."""
    runs = (
        kept_requests(spark, tables_dir).select("run_id").distinct()
        .join(run_times(spark, tables_dir), "run_id")
        .orderBy(F.desc("run_at"), F.desc("run_id"))
        .limit(1)
        .collect()
    )
    if not runs:
        raise ValueError("no run can be landed")
    return runs[0]["run_id"]


def landable_runs(spark: SparkSession, tables_dir: str, kept: DataFrame | None = None) -> list[int]:
    """Runs the landing rules accept, oldest first (a short list: one entry per refresh run)."""
    kept = kept_requests(spark, tables_dir) if kept is None else kept
    runs = (
        kept.select("run_id").distinct()
        .join(run_times(spark, tables_dir), "run_id")
        .orderBy("run_at", "run_id")
        .collect()
    )
    return [r["run_id"] for r in runs]


def land_each(spark: SparkSession, settings: Settings) -> None:
    """Land every run, oldest first, one append per run, so runs accumulate.

    The kept pages of all runs are computed once and checkpointed; each run's
    append then reads only its own slice of that copy.
    """
    kept = landed_pages(spark, settings.tables_dir).select("run_id", "body").checkpoint(eager=True)
    _prepare(spark, settings)
    for run_id in landable_runs(spark, settings.tables_dir, kept):
        pages = kept.filter(F.col("run_id") == F.lit(run_id)).select("body")
        landing.land_lines(spark, pages, settings.landing_table, settings.landing_root, replace=False)


def land_all(spark: SparkSession, settings: Settings) -> None:
    """Append the kept pages of every landable run in one write (the same lines as landing each in turn)."""
    pages = landed_pages(spark, settings.tables_dir).select("body")
    _prepare(spark, settings)
    landing.land_lines(spark, pages, settings.landing_table, settings.landing_root, replace=False)


# Queries


def raw_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run landed with replace off into one empty folder, read back as lines."""
    s = new_settings(spark, tables_dir, "append")
    land_each(spark, s)
    return read_landed_lines(spark, s)


def raw_replace(spark: SparkSession, tables_dir: str, run_a: int | None = None, run_b: int | None = None) -> DataFrame:
    """Land run_a, then run_b with replace on; the folder then holds run_b's lines alone."""
    if run_a is None or run_b is None:
        runs = landable_runs(spark, tables_dir)
        run_a, run_b = runs[0], runs[-1]
    s = new_settings(spark, tables_dir, "replace")
    land(spark, s, run_a, replace=False)
    land(spark, s, run_b, replace=True)
    return read_landed_lines(spark, s)


def bronze_landing(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Land one run (default: the newest landable run) with replace on and read the lines back."""
    run_id = latest_run(spark, tables_dir) if run_id is None else run_id
    s = new_settings(spark, tables_dir, "landing")
    land(spark, s, run_id)
    return read_landed_lines(spark, s)


def _silver(spark: SparkSession, tables_dir: str, label: str) -> Settings:
    s = new_settings(spark, tables_dir, label)
    land_all(spark, s)
    clean(spark, s)
    return s


def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run landed (runs accumulate), then the clean table published and read back."""
    return tables.read_table(spark, _silver(spark, tables_dir, "silver").clean_name)


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean table from every landed run, then both report tables published and read back."""
    s = _silver(spark, tables_dir, "gold")
    report(spark, s)
    return read_reports(spark, s)


def full_refresh(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Landing (replace on), cleaning and reports for one run; the report rows read back."""
    run_id = latest_run(spark, tables_dir) if run_id is None else run_id
    s = new_settings(spark, tables_dir, "full")
    refresh(spark, s, run_id)
    return read_reports(spark, s)


def refresh_restart(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """A refresh stopped after landing, then restarted; the report rows equal an uninterrupted refresh."""
    run_id = latest_run(spark, tables_dir) if run_id is None else run_id
    s = new_settings(spark, tables_dir, "restart")
    run_layer(spark, s, "landing", run_id)
    restart(spark, s, run_id)
    restart(spark, s, run_id)
    return read_reports(spark, s)


def layer_entry(
    spark: SparkSession, tables_dir: str, layer: str = "all", run_id: int | None = None, settings: Settings | None = None
) -> DataFrame:
    """Run one named layer or all three; returns what the (last) layer wrote: lines, clean rows or report rows.

    Without ``settings`` the layer works in a new namespace, where only 'landing' and 'all' find their input.
    """
    run_id = latest_run(spark, tables_dir) if run_id is None else run_id
    s = settings or new_settings(spark, tables_dir, "layer")
    run_layer(spark, s, layer, run_id)
    if layer == "landing":
        return read_landed_lines(spark, s)
    return tables.read_table(spark, s.clean_name) if layer == "cleaning" else read_reports(spark, s)


def table_create(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the clean table from the cleaned rows' schema, create it again (no change); its columns in order."""
    s = new_settings(spark, tables_dir, "create")
    schema = silver_rows(spark, tables_dir).schema
    tables.ensure_namespace(spark, s.namespace, f"{s.root}/catalog")
    loc = f"{s.root}/clean/{s.clean_table}"
    tables.ensure_table(spark, s.clean_name, schema, loc, s.version)
    tables.ensure_table(spark, s.clean_name, schema, f"{loc}-other", "other")
    return tables.columns(spark, s.clean_name)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the oldest run's snapshot, then the full clean rows, then an empty result; read back."""
    s = _silver(spark, tables_dir, "overwrite")
    runs = landable_runs(spark, tables_dir)
    first = run_snapshots(spark, tables_dir).filter(F.col("run_id") == runs[0]).drop("run_id")
    final = clean_listings(spark, landing_path(spark, s)).checkpoint(eager=True)
    tables.publish(spark, first, s.clean_name, sort_by=["country"])
    tables.publish(spark, final, s.clean_name, sort_by=["country"])
    tables.publish(spark, final.limit(0), s.clean_name, sort_by=["country"])
    return tables.read_table(spark, s.clean_name)


def write_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table written with rows ordered by country inside each file; read back."""
    s = _silver(spark, tables_dir, "sorted")
    return tables.read_table(spark, s.clean_name).select("id", "country", "brewery_type")


def write_distributed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows written to one table partitioned by report, one file per report value; read back."""
    s = _silver(spark, tables_dir, "distributed")
    rows = report_ops.report_set(tables.read_table(spark, s.clean_name))
    name = f"{s.namespace}.report_rows"
    tables.ensure_table(spark, name, rows.schema, f"{s.root}/reports/report_rows", s.version, partition_by=["report"])
    tables.publish(spark, rows, name)
    return tables.read_table(spark, name).select("report", "value", "count")


def table_read_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table read through the existence check."""
    s = _silver(spark, tables_dir, "read")
    return tables.read_table(spark, s.clean_name).select("id", "name", "brewery_type", "country", "longitude", "latitude")


def table_preview(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """First ``n`` rows of the clean table by id and of each report table by value."""
    s = _silver(spark, tables_dir, "preview")
    report(spark, s)
    clean_rows = tables.read_table(spark, s.clean_name)
    parts = [
        clean_rows.orderBy(F.col("id").asc_nulls_last()).limit(n).select(
            F.lit("clean").alias("table"), F.col("id").alias("key"), F.col("name").alias("label")
        )
    ]
    for name, col in s.reports:
        t = tables.read_table(spark, s.report_name(name))
        parts.append(
            t.orderBy(F.col(col).asc_nulls_last()).limit(n).select(
                F.lit(name).alias("table"), F.col(col).cast("string").alias("key"), F.col("count").cast("string").alias("label")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables of a fresh namespace after a full refresh."""
    s = new_settings(spark, tables_dir, "list")
    refresh(spark, s, latest_run(spark, tables_dir))
    return tables.list_tables(spark, s.namespace)


def table_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns, properties and location of the clean table after a cleaning run."""
    s = _silver(spark, tables_dir, "describe")
    return tables.describe(spark, s.clean_name)


# Jobs that keep further tables


def latest_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the clean table where each id keeps its newest run's record, then read it back."""
    s = new_settings(spark, tables_dir, "latest")
    rows = landed_latest_per_id(spark, tables_dir)
    tables.ensure_namespace(spark, s.namespace, f"{s.root}/catalog")
    name = f"{s.namespace}.clean_latest"
    tables.ensure_table(spark, name, rows.schema, f"{s.root}/clean/clean_latest", s.version)
    tables.publish(spark, rows, name, sort_by=["country"])
    return tables.read_table(spark, name)


def clean_with_quarantine(spark: SparkSession, settings: Settings) -> None:
    """Publish quarantined landed records with their reasons, then the clean table as usual.

    Quarantine reads the kept pages of every run with their run and page, so each
    set-aside record can be traced to its reply; the clean table is then built by
    the cleaning layer from the landed files, unchanged by the quarantine.
    """
    trimmed = clean_ops.trim_strings(landed_records(spark, settings.tables_dir))
    flagged = quarantine_reasons(trimmed).filter(F.size("reasons") > 0)
    tables.ensure_namespace(spark, settings.namespace, f"{settings.root}/catalog")
    name = f"{settings.namespace}.quarantine"
    tables.ensure_table(spark, name, flagged.schema, f"{settings.root}/quarantine", settings.version)
    tables.publish(spark, flagged, name, allow_empty=True)
    clean(spark, settings)


def quarantine_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run landed, quarantined and cleaned; the quarantine table read back."""
    s = new_settings(spark, tables_dir, "quarantine")
    land_all(spark, s)
    clean_with_quarantine(spark, s)
    return tables.read_table(spark, f"{s.namespace}.quarantine").select("run_id", "page", "id", "reasons")


def merge_history(spark: SparkSession, settings: Settings, run_id: int) -> None:
    """Merge one run's snapshot into the type-2 history table.

    For each id in the run: no current version opens version 1; a current version
    with other values is closed at the run's time and the next version opens; equal
    values change nothing, and only buckets with a changed listing are rewritten. Runs are merged in time order, and merging a run again
    adds nothing, because its changes already are the current versions.
    """
    when = run_times(spark, settings.tables_dir).filter(F.col("run_id") == run_id).select(F.col("run_at").alias("_at"))
    snap = run_snapshot(spark, settings.tables_dir, run_id).filter(F.col("id").isNotNull()).crossJoin(F.broadcast(when))
    snap = snap.select("id", "_at", F.struct(*VALUE_FIELDS).alias("_v"))
    name = f"{settings.namespace}.listing_history"
    schema = (
        "id string, version int, valid_from timestamp, valid_to timestamp, current boolean, "
        + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_RECORD.fields if f.name != "id")
    )
    empty = spark.createDataFrame([], schema)
    tables.ensure_namespace(spark, settings.namespace, f"{settings.root}/catalog")
    ensure_buckets(spark, name, empty.schema, f"{settings.root}/history")
    hist = spark.table(name)
    cur = hist.filter("current").select("id", "version", "valid_from", F.struct(*VALUE_FIELDS).alias("_cv"))
    j = snap.join(cur, "id", "left")
    changed = j.filter(
        F.col("_cv").isNull() | (~F.col("_v").eqNullSafe(F.col("_cv")) & (F.col("_at") > F.col("valid_from")))
    ).drop("_cv", "valid_from").checkpoint()
    opened = changed.select(
        "id",
        (F.coalesce(F.col("version"), F.lit(0)) + 1).cast("int").alias("version"),
        F.col("_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("current"),
        *[F.col("_v").getField(c).alias(c) for c in VALUE_FIELDS],
    )
    closing = changed.filter(F.col("version").isNotNull()).select("id", "version", F.col("_at").alias("_end"))

    def close_and_open(old: DataFrame) -> DataFrame:
        kept = (
            old.join(closing, ["id", "version"], "left")
            .withColumn("valid_to", F.coalesce(F.col("_end"), F.col("valid_to")))
            .withColumn("current", F.col("current") & F.col("_end").isNull())
            .drop("_end")
        )
        return kept.unionByName(opened)

    merge_rows(spark, name, changed, ["id"], close_and_open)


def history_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every run into the history table in time order, merge the last run again, read back."""
    s = new_settings(spark, tables_dir, "history")
    runs = landable_runs(spark, tables_dir)
    for run_id in runs:
        merge_history(spark, s, run_id)
    merge_history(spark, s, runs[-1])
    return tables.read_table(spark, f"{s.namespace}.listing_history").select(
        "id", "version", "valid_from", "valid_to", "current", "name", "brewery_type", "phone", "website_url"
    )


def apply_feed(spark: SparkSession, settings: Settings) -> None:
    """Merge the change feed into the clean table in place: newest edit per listing wins.

    Redelivered edits count once, so applying the same feed again changes nothing.
    """
    feed = edit_ops.normalize_edits(load(spark, settings.tables_dir, "listing_edits"))
    merged = edit_ops.apply_edits(tables.read_table(spark, settings.clean_name), edit_ops.latest_edits(feed))
    tables.publish(spark, merged, settings.clean_name, sort_by=["country"], allow_empty=True)


def edits_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean table from every landed run, with the change feed merged into it; read back."""
    s = _silver(spark, tables_dir, "edits")
    apply_feed(spark, s)
    return tables.read_table(spark, s.clean_name)


def land_traced(spark: SparkSession, settings: Settings, pages: DataFrame, replace: bool) -> None:
    """Land pages as raw lines, and keep a list of where each line came from.

    The table ``landed_pages`` has every column of ``pages`` but the ``body``, of which it keeps the SHA-256. Lines
    themselves stay as the source served them.
    """
    _prepare(spark, settings)
    landing.land_lines(spark, pages.select("body"), settings.landing_table, settings.landing_root, replace)
    origin = pages.withColumn("body_sha256", F.sha2("body", 256)).drop("body")
    name = f"{settings.landing_namespace}.landed_pages"
    tables.ensure_table(spark, name, origin.schema, f"{settings.root}/landing/pages", settings.version)
    if replace or tables.read_table(spark, name).isEmpty():
        tables.publish(spark, origin, name, allow_empty=True)
    else:
        origin.write.insertInto(name)


def read_traced(spark: SparkSession, settings: Settings) -> DataFrame:
    """The landed lines with where they came from: the pages that :func:`land_traced` was given, as they lie in storage."""
    lines = read_landed_lines(spark, settings).select(F.sha2("body", 256).alias("body_sha256"), "body").dropDuplicates(["body_sha256"])
    origin = tables.read_table(spark, f"{settings.landing_namespace}.landed_pages").join(lines, "body_sha256", "left")
    return origin.filter("body IS NOT NULL OR body_sha256 IS NULL").drop("body_sha256")  # a missing body lies there as an empty line


def bronze_refresh(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Land one run's pages in place of all landed data (or those of every run, if None), and read them back."""
    s = new_settings(spark, tables_dir, "bronze")
    land_traced(spark, s, landed_pages(spark, tables_dir, run_id), replace=True)
    return read_traced(spark, s).select("run_id", "page", "worker", "body")


def resume_refresh(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Land stopped runs from all their attempts, publish the pages that no attempt fetched as ``landing_gaps``, read the lines back."""
    s = new_settings(spark, tables_dir, "resume")
    land_traced(spark, s, ingest_resume(spark, tables_dir, run_id), replace=True)
    gaps, name = resume_gaps(spark, tables_dir, run_id), f"{s.landing_namespace}.landing_gaps"
    tables.ensure_table(spark, name, gaps.schema, f"{s.root}/landing/gaps", s.version)
    tables.publish(spark, gaps, name, allow_empty=True)
    return read_traced(spark, s).select("run_id", "page", "attempt", "body")


def purge(spark: SparkSession, settings: Settings) -> DataFrame:
    """Take listings that the change feed has deleted out of the traced landed lines, then rebuild the clean table and the reports.

    Returns ``run_id, page, removed, kept``. Landed data changes only once all lines are rewritten.
    """
    feed = edit_ops.normalize_edits(load(spark, settings.tables_dir, "listing_edits"))
    deleted = edit_ops.latest_edits(feed, ()).filter(F.col("op") == "delete").select(F.col("listing_id").alias("id"))
    purged = purge_records(read_traced(spark, settings), deleted, ("run_id", "page"))
    land_traced(spark, settings, purged.select("run_id", "page", "worker", "body"), replace=True)
    clean(spark, settings, allow_empty=True)
    report(spark, settings, allow_empty=True)
    return purged.select("run_id", "page", "removed", "kept")


def purge_deleted_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run landed and cleaned, then purged of deleted listings; records removed and kept per landed page."""
    s = new_settings(spark, tables_dir, "purge")
    land_traced(spark, s, landed_pages(spark, tables_dir), replace=True)
    return purge(spark, s)


def resume_run(spark: SparkSession, settings: Settings, run_id: int) -> DataFrame:
    """Land a stopped run from all its attempts (latest successful reply per page); return the gap report."""
    pages = ingest_resume(spark, settings.tables_dir, run_id).select("body")
    _prepare(spark, settings)
    landing.land_lines(spark, pages, settings.landing_table, settings.landing_root, settings.replace)
    return resume_gaps(spark, settings.tables_dir, run_id)
