"""Queries over ingest runs: page plans, audits, gates, landing and fetch quality.

Inputs are the metadata replies (``meta_replies``: one row per record-total
request) and the page requests (``fetch_pages``: one row per page request).
Queries that take a ``run_id`` cover every run when it is None.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.text import is_json, one_line, trim_spaces
from kegstack.operators import ingest as ops
from kegstack.schema import LISTING_FIELDS
from kegstack.sources.fields import field_types
from kegstack.sources.pages import parse_records, record_array, records_from_bodies
from kegstack.sources.tables import load


def _runs(df: DataFrame, run_id: int | None) -> DataFrame:
    return df if run_id is None else df.filter(F.col("run_id") == F.lit(run_id))


def _meta(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return _runs(load(spark, tables_dir, "meta_replies"), run_id)


def _fetch(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    return _runs(load(spark, tables_dir, "fetch_pages"), run_id)


def latest_totals(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """``(run_id, attempt, total)`` of each run's highest attempt, for runs whose attempt got a total."""
    meta = _meta(spark, tables_dir, run_id)
    return ops.attempt_totals(meta).join(ops.highest_attempts(meta), ["run_id", "attempt"], "left_semi")


def page_plan(spark: SparkSession, tables_dir: str, workers: int = 10) -> DataFrame:
    """Pages each run attempt must fetch, from its record total, with the fetching worker."""
    totals = ops.attempt_totals(load(spark, tables_dir, "meta_replies")).filter(F.col("total").isNotNull())
    return ops.page_plan(totals, workers=workers).select("run_id", "attempt", "page", "worker", "total")


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run attempt and worker: requests, successes and failed pages."""
    reqs = ops.requests(load(spark, tables_dir, "fetch_pages").select("run_id", "attempt", "page", "worker", "status"))
    return ops.audit(reqs)


_REQUEST = (*ops.REQUEST_KEY, "worker", "status")


def _with_bodies(fetch: DataFrame, kept: DataFrame) -> DataFrame:
    """The kept requests with their bodies.

    Which pages to keep is decided on narrow rows, so bodies are shuffled once at most, by a key of
    one page, and those of dropped pages not at all.
    """
    bodies = fetch.filter(ops.is_ok("status")).select(*ops.REQUEST_KEY, "body")
    return ops.requests(bodies.join(kept.select(*ops.REQUEST_KEY, "worker"), list(ops.REQUEST_KEY)))


def ingest_gate(
    spark: SparkSession, tables_dir: str, run_id: int | None = None, policy: str = "drop_worker"
) -> DataFrame:
    """Status-200 pages of each run's highest attempt that the failure policy lets it land."""
    fetch = _fetch(spark, tables_dir, run_id)
    latest = fetch.select(*_REQUEST).join(ops.highest_attempts(fetch), ["run_id", "attempt"], "left_semi")
    return _with_bodies(fetch, ops.gate(ops.requests(latest), policy)).select("run_id", "page", "worker", "body")


def kept_requests(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The page requests, without bodies, that the landing layer keeps for each run.

    A run lands from its highest attempt: the record total of that attempt's last
    status-200 metadata reply plans pages ``1..ceil(total/200)``; rows beyond the
    plan are ignored; every worker with a failed planned page loses all its
    pages. A run with no total, or with a planned page that has no row at all,
    lands nothing. With a ``run_id`` such a run raises ``IngestError`` instead.
    """
    sizes = latest_totals(spark, tables_dir, run_id).select(
        "run_id", "attempt", ops.planned_page_count(F.col("total")).alias("pages")
    ).filter(F.col("pages").isNotNull())
    fetch = _fetch(spark, tables_dir, run_id).select(*_REQUEST)
    reqs = ops.requests(fetch).join(sizes, ["run_id", "attempt"]).filter(F.col("page").between(1, F.col("pages")))
    present = reqs.groupBy("run_id").agg(F.count(F.lit(1)).alias("present"))
    complete = sizes.join(present, "run_id", "left").filter(F.coalesce("present", F.lit(0)) == F.col("pages"))
    if run_id is not None:
        _check_run(sizes, complete, run_id)
    return ops.gate(reqs, "drop_worker").join(complete.select("run_id"), "run_id", "left_semi").select(*_REQUEST)


def landed_pages(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The pages of ``kept_requests``, bodies as one line each."""
    kept = _with_bodies(_fetch(spark, tables_dir, run_id), kept_requests(spark, tables_dir, run_id))
    return ops.landing_lines(kept.select("run_id", "page", "worker", "body"))


def _check_run(sizes: DataFrame, complete: DataFrame, run_id: int) -> None:
    if not sizes.limit(1).collect():
        raise ops.IngestError(f"run {run_id}: no status-200 record total for its highest attempt")
    if not complete.limit(1).collect():
        raise ops.IngestError(f"run {run_id}: a planned page was never requested")


def bronze_ingest(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Landed lines of each run under the landing rules (every run when ``run_id`` is None)."""
    return landed_pages(spark, tables_dir, run_id)


def corrupt_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status-200 requests whose body is not a list of listing records, with the reason."""
    reqs = ops.requests(
        load(spark, tables_dir, "fetch_pages")
        .filter(ops.is_ok("status"))
        .select("run_id", "attempt", "page", "worker", "body")
    )
    texts = reqs.select("run_id", "attempt", "page", "worker", one_line("body").alias("_t"))
    parsed = texts.select(
        "*",
        F.from_json("_t", "array<struct<id:string>>").alias("_p"),
        (~is_json("_t")).alias("_invalid"),
    )
    blank = F.col("_t").isNull() | F.regexp_like(F.col("_t"), F.lit(r"^\s*$"))
    objects = F.col("_p").isNotNull() & F.forall("_p", lambda x: x.isNotNull())
    reason = (
        F.when(blank, "empty")
        .when(F.col("_invalid"), "malformed")
        .when(objects & (F.size("_p") == 0), "empty")
        .when(~objects, "not_records")
    )
    return parsed.select("run_id", "attempt", "page", "worker", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def page_gaps(spark: SparkSession, tables_dir: str, workers: int = 10) -> DataFrame:
    """Planned pages of each run that no attempt fetched with status 200, with the last status seen."""
    plan = ops.page_plan(latest_totals(spark, tables_dir), workers=workers).select("run_id", "page")
    seen = (
        load(spark, tables_dir, "fetch_pages")
        .groupBy("run_id", "page")
        .agg(
            F.count_distinct("attempt").alias("attempts"),
            F.max(ops.is_ok("status")).alias("_ok"),
            F.max_by("status", "requested_at").alias("last_status"),
        )
    )
    joined = plan.join(seen, ["run_id", "page"], "left").filter(~F.coalesce("_ok", F.lit(False)))
    return joined.select("run_id", "page", F.coalesce("attempts", F.lit(0)).alias("attempts"), "last_status")


def _latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing records of the status-200 requests of each run's highest attempt, bad-body rows dropped."""
    meta = load(spark, tables_dir, "meta_replies")
    fetch = load(spark, tables_dir, "fetch_pages").filter(ops.is_ok("status"))
    reqs = ops.requests(
        fetch.select("run_id", "attempt", "page", "body").join(ops.highest_attempts(meta), ["run_id", "attempt"], "left_semi")
    )
    return records_from_bodies(reqs, keep=("run_id", "attempt", "page"), good_only=True)


def total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's announced total beside the records and ids its successful pages delivered."""
    recs = _latest_records(spark, tables_dir).select("run_id", "page", trim_spaces("id").alias("id"))
    per_id = recs.groupBy("run_id", "id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("page").alias("pages")
    )
    per_run = per_id.groupBy("run_id").agg(
        F.sum("n").alias("records"),
        F.count("id").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
        F.count_if(F.col("id").isNotNull() & (F.col("pages") >= 2)).alias("repeated_ids"),
    )
    meta = load(spark, tables_dir, "meta_replies")
    runs = ops.highest_attempts(meta).join(ops.attempt_totals(meta), ["run_id", "attempt"], "left")
    out = runs.join(per_run, "run_id", "left")
    return out.select(
        "run_id",
        "total",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", "distinct_ids", "null_ids", "repeated_ids")],
    )


def pagination_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids served on two or more pages within one run attempt."""
    reqs = ops.requests(
        load(spark, tables_dir, "fetch_pages").filter(ops.is_ok("status")).select("run_id", "attempt", "page", "body")
    )
    recs = records_from_bodies(reqs, keep=("run_id", "attempt", "page")).select(
        "run_id", "attempt", "page", trim_spaces("id").alias("id")
    )
    recs = recs.filter(F.col("id").isNotNull() & (F.col("id") != ""))
    grouped = recs.groupBy("run_id", "attempt", "id").agg(
        F.sort_array(F.collect_set("page")).alias("pages"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.filter(F.size("pages") >= 2)


def worker_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run attempt and worker: requests, delivered records, busy time and first/last request."""
    reqs = ops.requests(
        load(spark, tables_dir, "fetch_pages").select(
            "run_id", "attempt", "page", "worker", "status", "elapsed_ms", "requested_at", "body"
        )
    )
    # A projection of its own keeps each body from being parsed once per use of its records.
    texts = reqs.withColumn("_t", F.when(ops.is_ok("status"), one_line("body"))).drop("body")
    parsed = texts.withColumn("_p", parse_records(F.col("_t")))
    records = F.size(F.filter(record_array(F.col("_t"), F.col("_p")), lambda r: r.isNotNull()))
    return parsed.groupBy("run_id", "attempt", "worker").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(records).cast("bigint").alias("records"),
        F.sum(F.coalesce("elapsed_ms", F.lit(0))).cast("bigint").alias("busy_ms"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def fetch_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 reply times per run and worker (mergeable sketch, one shuffle)."""
    rows = load(spark, tables_dir, "fetch_pages").filter(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy("run_id", "worker").agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
    return agg.select(
        "run_id", "worker", "requests", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p50", "p95", "p99"))]
    )


def ingest_resume(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Planned pages of a stopped run combined across attempts: each from the latest successful attempt."""
    plan = ops.page_plan(latest_totals(spark, tables_dir, run_id)).select("run_id", "page")
    ok = _fetch(spark, tables_dir, run_id).filter(ops.is_ok("status"))
    best = ok.groupBy("run_id", "page").agg(
        F.max("attempt").alias("attempt"), F.max_by("body", "attempt").alias("body")
    )
    got = plan.join(best, ["run_id", "page"])
    return got.select("run_id", "page", "attempt", one_line("body").alias("body"))


def resume_gaps(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """The gap report of a resume: planned pages with no successful reply in any attempt."""
    plan = ops.page_plan(latest_totals(spark, tables_dir, run_id)).select("run_id", "page")
    ok = _fetch(spark, tables_dir, run_id).filter(ops.is_ok("status")).select("run_id", "page")
    return plan.join(ok, ["run_id", "page"], "left_anti")


def landed_run_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, records, bytes and distinct ids that each run lands, to spot shrinking or inflated runs."""
    pages = landed_pages(spark, tables_dir).select("run_id", F.coalesce("body", F.lit("")).alias("text"))
    items = record_array(F.col("text"), parse_records(F.col("text")))
    good = pages.select("run_id", "text", F.filter(items, lambda r: r.isNotNull()).alias("records"))
    sizes = good.groupBy("run_id").agg(
        F.count("*").alias("lines"), F.sum(F.size("records")).alias("records"), F.sum(F.octet_length("text")).alias("bytes")
    )
    ids = good.select("run_id", F.explode("records.id").alias("id")).groupBy("run_id").agg(
        F.count_distinct(trim_spaces("id")).alias("distinct_ids")
    )
    runs = load(spark, tables_dir, "meta_replies").select("run_id").distinct()
    joined = runs.join(sizes, "run_id", "left").join(ids, "run_id", "left")
    return joined.select("run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "records", "bytes", "distinct_ids")])


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the fields of all served records and their JSON types, to notice new, renamed, dropped or retyped ones."""
    served = load(spark, tables_dir, "fetch_pages").filter(ops.is_ok("status"))
    found = field_types(ops.requests(served.select(*ops.REQUEST_KEY, "body")))
    return found.withColumn("known", F.col("field").isin(*LISTING_FIELDS))
