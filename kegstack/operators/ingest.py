"""Ingest operators: record totals, page plans, per-worker audits and failure gates.

Page requests are rows ``(run_id, attempt, page, worker, status, body, ...)``.
Rows equal in ``(run_id, attempt, page)`` are one request. A page failed when its
status is not 200, a missing status included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegstack.functions.text import one_line
from kegstack.schema import PAGE_SIZE

REQUEST_KEY = ("run_id", "attempt", "page")
POLICIES = ("fail", "drop_page", "drop_worker")

# Pages are generated in chunks of this many, so one huge total spreads over many tasks.
_PLAN_CHUNK = 10_000


class IngestError(RuntimeError):
    """A run cannot be landed: no record total, a planned page never fetched, or a failed page under 'fail'."""


def is_ok(status: Column | str = "status") -> Column:
    """True for status 200; a missing status counts as a failure."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col == 200, F.lit(False))


def requests(pages: DataFrame) -> DataFrame:
    """One row per request: repeated deliveries of a request are copies, so any one is kept."""
    return pages.dropDuplicates(list(REQUEST_KEY))


def attempt_totals(meta: DataFrame) -> DataFrame:
    """``(run_id, attempt, total)`` from each attempt's last status-200 metadata reply.

    ``total`` is read as an integer whether the reply holds a JSON number or a numeric string.
    """
    ok = meta.filter(is_ok("status")).select(
        "run_id",
        "attempt",
        "requested_at",
        F.get_json_object("body", "$.total").try_cast("bigint").alias("total"),
    )
    return ok.groupBy("run_id", "attempt").agg(F.max_by("total", "requested_at").alias("total"))


def highest_attempts(df: DataFrame) -> DataFrame:
    """``(run_id, attempt)`` with each run's highest attempt."""
    return df.groupBy("run_id").agg(F.max("attempt").alias("attempt"))


def planned_page_count(total: Column, page_size: int = PAGE_SIZE) -> Column:
    return F.ceil(total / F.lit(page_size)).cast("bigint")


def page_plan(totals: DataFrame, workers: int = 10, page_size: int = PAGE_SIZE) -> DataFrame:
    """One row per planned page ``1..ceil(total/page_size)``; worker is ``(page - 1) mod workers``.

    Pages are generated in two steps (chunks, then pages of a chunk) with a shuffle
    in between, so a run with a very large total is planned by many tasks.
    """
    counted = totals.withColumn("_pages", planned_page_count(F.col("total"), page_size)).filter(
        F.col("_pages") >= 1
    )
    chunks = counted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_pages") - 1) / _PLAN_CHUNK)))
    ).repartition("run_id", "_chunk")
    first = F.col("_chunk") * _PLAN_CHUNK + 1
    last = F.least((F.col("_chunk") + 1) * _PLAN_CHUNK, F.col("_pages"))
    pages = chunks.withColumn("page", F.explode(F.sequence(first, last))).withColumn("page", F.col("page").cast("int"))
    return pages.select(
        *[c for c in totals.columns if c != "total"],
        "page",
        ((F.col("page") - 1) % workers).cast("int").alias("worker"),
        "total",
    )


def audit(reqs: DataFrame) -> DataFrame:
    """Per ``(run_id, attempt, worker)``: requests, successes, failed pages ascending, and all_ok."""
    agg = reqs.groupBy("run_id", "attempt", "worker").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_ok("status")).alias("succeeded"),
        F.sort_array(F.collect_list(F.when(~is_ok("status"), F.col("page")))).alias("failed_pages"),
    )
    return agg.withColumn("all_ok", F.col("requests") == F.col("succeeded"))


def failed_workers(reqs: DataFrame, keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Distinct ``(*keys, worker)`` that made at least one failed request."""
    return reqs.filter(~is_ok("status")).select(*keys, "worker").distinct()


def gate(reqs: DataFrame, policy: str = "drop_worker", keys: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """The status-200 requests a run may land under a failure policy.

    * ``drop_worker``: drop every page of a worker that had a failed page;
    * ``drop_page``: keep every status-200 page;
    * ``fail``: raise ``IngestError`` if any page failed, else keep all pages.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown failure policy {policy!r}; use one of {POLICIES}")
    ok = reqs.filter(is_ok("status"))
    if policy == "drop_page":
        return ok
    if policy == "fail":
        bad = reqs.filter(~is_ok("status")).select(*keys, "page").limit(1).collect()
        if bad:
            raise IngestError(f"page {bad[0]['page']} of run {bad[0][keys[0]]} failed; nothing is landed")
        return ok
    return ok.join(failed_workers(reqs, keys), [*keys, "worker"], "left_anti")


def landing_lines(pages: DataFrame) -> DataFrame:
    """Bodies as landed lines: each CR and LF replaced by one space."""
    return pages.withColumn("body", one_line("body"))
