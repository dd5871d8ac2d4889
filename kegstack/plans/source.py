"""The job from a live paged source to landed data: total, plan, fetch, audit, failure policy, landing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.text import one_line
from kegstack.operators import ingest as ops
from kegstack.plans.layers import Settings, landing_path
from kegstack.session import fresh_dir
from kegstack.sinks import landing, tables
from kegstack.sources.paged import PagedSource, fetch_pages

#: What a failed page takes with it, by policy.
_LOST = {"fail": ["run_id"], "drop_worker": ["run_id", "worker"], "drop_page": ["run_id", "page"]}


def fetch_and_land(
    spark: SparkSession,
    settings: Settings,
    runs: DataFrame,
    total_options: Mapping[str, str],
    page_options: Mapping[str, str],
    policy: str = "fail",
    source: type[PagedSource] = PagedSource,
    workers: int = 10,
    pause: float = 1.0,
) -> DataFrame:
    """Fetch the ``runs`` (a ``run_id`` column) from a source and land their pages; one row per planned page.

    The options say where ``source`` finds a run's record total and its pages, for example
    ``{"url": "https://host/meta"}`` and ``{"url": "https://host/list?page={page}&per_page={per_page}"}``.
    A run without a total lands nothing and gives no rows. A failed page keeps back its whole run
    ('fail'), the pages of its worker ('drop_worker') or only itself ('drop_page').

    Replies are staged once, so audit and landing see the same ones. Landed data changes after the last
    fetch, and not at all if nothing may land. The requests, successes and failed pages of every
    worker are published as the table ``fetch_audit`` beside the landed lines.
    """
    if policy not in _LOST:
        raise ValueError(f"unknown failure policy {policy!r}; use one of {tuple(_LOST)}")
    root = fresh_dir(spark, "fetch")
    asked = fetch_pages(
        spark, runs.select("run_id", F.lit(1).alias("pages")), f"{root}/totals", source, workers=1, pause=pause, options=dict(total_options)
    )
    total = F.get_json_object("body", "$.total").try_cast("bigint")
    plan = asked.filter(ops.is_ok()).select("run_id", ops.planned_page_count(total).alias("pages")).filter("pages IS NOT NULL")
    pages = fetch_pages(spark, plan, f"{root}/pages", source, workers=workers, pause=pause, options=dict(page_options))

    landing_path(spark, settings)
    audit = ops.audit(pages.withColumn("attempt", F.lit(1))).drop("attempt")
    name = f"{settings.landing_namespace}.fetch_audit"
    tables.ensure_table(spark, name, audit.schema, f"{settings.root}/fetch_audit", settings.version)
    tables.publish(spark, audit, name, allow_empty=True)

    lost = pages.filter(~ops.is_ok()).select(*_LOST[policy]).distinct().withColumn("_lost", F.lit(True))
    judged = pages.join(lost, _LOST[policy], "left").withColumn("landed", F.col("_lost").isNull())
    lines = judged.filter("landed").select(F.coalesce(one_line("body"), F.lit("")).alias("body"))
    if not lines.isEmpty():
        landing.land_lines(spark, lines, settings.landing_table, settings.landing_root, settings.replace)
    size = F.octet_length(F.coalesce(one_line("body"), F.lit(""))).cast("bigint")
    return judged.select("run_id", "page", "worker", "status", "landed", F.when(F.col("landed"), size).alias("bytes"))
