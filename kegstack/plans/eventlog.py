"""Run history, lineage and health reports rebuilt from Spark event logs.

Input is ``job_log_lines``: one row per event-log line with the log's name and
line number. Lines that are not valid JSON are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegstack.operators import graph
from kegstack.operators import ingest as ingest_ops
from kegstack.session import work_root
from kegstack.sources.eventlog import epoch_ms, event_is, parse_events
from kegstack.sources.tables import load


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_events(load(spark, tables_dir, "job_log_lines"))


def _names(prop: str):
    raw = F.col("e.Properties").getItem(prop)
    return F.coalesce(F.filter(F.split(raw, ","), lambda x: x != ""), F.array().cast("array<string>"))


def job_history(ev: DataFrame) -> DataFrame:
    """One row per job start, joined with its end event in the same log."""
    ok = ev.filter("valid")
    starts = ok.filter(event_is("JobStart")).select(
        "log_name",
        F.col("e.`Job ID`").alias("job_id"),
        F.col("e.Properties").getItem("run.id").try_cast("bigint").alias("run_id"),
        F.col("e.Properties").getItem("spark.job.description").alias("description"),
        epoch_ms("e.`Submission Time`").alias("started_at"),
        _names("lineage.inputs").alias("inputs"),
        _names("lineage.outputs").alias("outputs"),
    )
    ends = (
        ok.filter(event_is("JobEnd"))
        .select(
            "log_name",
            F.col("e.`Job ID`").alias("job_id"),
            epoch_ms("e.`Completion Time`").alias("ended_at"),
            F.col("e.`Job Result`.Result").alias("result"),
            F.col("e.`Job Result`.Exception.Message").alias("message"),
        )
        .dropDuplicates(["log_name", "job_id"])
    )
    joined = starts.join(ends, ["log_name", "job_id"], "left")
    outcome = (
        F.when(F.col("result") == "JobSucceeded", "succeeded")
        .when(F.col("result") == "JobFailed", "failed")
        .when(F.col("result").isNull(), "running")
        .otherwise(F.lower("result"))
    )
    return joined.select(
        "log_name",
        "job_id",
        "run_id",
        "description",
        "started_at",
        "ended_at",
        outcome.alias("outcome"),
        F.when(F.col("result") == "JobFailed", F.col("message")).alias("error"),
        "inputs",
        "outputs",
    )


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job: start, end, outcome, error, run and the datasets read and written."""
    return job_history(events(spark, tables_dir))


def lineage_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dataset-to-dataset edges of successful jobs, with how many jobs made them and when last."""
    return graph.edges_from_jobs(run_history(spark, tables_dir).filter(F.col("outcome") == "succeeded"))


def lineage_upstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset's direct and transitive upstream datasets with the shortest hop count."""
    edges = lineage_edges(spark, tables_dir).select("source", "target").distinct()
    return graph.upstream_closure(edges)


def app_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per application log: id, start, end, completeness, and job counts by outcome."""
    ev = events(spark, tables_dir)
    ok = F.col("valid")
    per_log = ev.groupBy("log_name").agg(
        F.max(F.when(ok & event_is("ApplicationStart"), F.col("e.`App ID`"))).alias("app_id"),
        F.max(F.when(ok & event_is("ApplicationStart"), epoch_ms("e.Timestamp"))).alias("started_at"),
        F.max(F.when(ok & event_is("ApplicationEnd"), epoch_ms("e.Timestamp"))).alias("ended_at"),
        F.coalesce(F.max(ok & event_is("ApplicationEnd")), F.lit(False)).alias("complete"),
        F.max(~ok).alias("truncated"),
        F.count_if(ok & event_is("JobStart")).alias("jobs"),
        F.count_if(ok & event_is("JobEnd") & (F.col("e.`Job Result`.Result") == "JobFailed")).alias("failed_jobs"),
    )
    running = (
        job_history(ev).filter(F.col("outcome") == "running").groupBy("log_name").agg(F.count(F.lit(1)).alias("running_jobs"))
    )
    return per_log.join(running, "log_name", "left").select(
        "log_name",
        "app_id",
        "started_at",
        "ended_at",
        "complete",
        "truncated",
        "jobs",
        "failed_jobs",
        F.coalesce("running_jobs", F.lit(0)).cast("bigint").alias("running_jobs"),
    )


def stage_stats(spark: SparkSession, tables_dir: str, skew_factor: float = 5.0) -> DataFrame:
    """Per stage: task count, failures, lower-median and max task time, records read, skew flag."""
    ev = events(spark, tables_dir).filter("valid")
    tasks = ev.filter(event_is("TaskEnd")).select(
        "log_name",
        F.col("e.`Stage ID`").alias("stage_id"),
        (F.col("e.`Task Info`.`Finish Time`") - F.col("e.`Task Info`.`Launch Time`")).alias("ms"),
        F.coalesce(F.col("e.`Task Info`.Failed"), F.lit(False)).alias("failed"),
        F.coalesce(F.col("e.`Task Metrics`.`Input Metrics`.`Records Read`"), F.lit(0)).alias("records"),
    )
    stats = tasks.groupBy("log_name", "stage_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if("failed").alias("failed_tasks"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY ms)").cast("bigint").alias("median_ms"),
        F.max("ms").alias("max_ms"),
        F.sum("records").cast("bigint").alias("records_read"),
    )
    declared = (
        ev.filter(event_is("StageCompleted"))
        .groupBy("log_name", F.col("e.`Stage Info`.`Stage ID`").alias("stage_id"))
        .agg(F.max("e.`Stage Info`.`Number of Tasks`").alias("declared_tasks"))
    )
    out = stats.join(declared, ["log_name", "stage_id"], "left")
    return out.select(
        "log_name",
        "stage_id",
        "tasks",
        "failed_tasks",
        "median_ms",
        "max_ms",
        "records_read",
        (F.col("max_ms") > F.lit(skew_factor) * F.col("median_ms")).alias("skewed"),
        "declared_tasks",
    )


def failed_job_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed jobs grouped by error message: how many, in how many logs, first and last seen."""
    failed = run_history(spark, tables_dir).filter(F.col("outcome") == "failed")
    return failed.groupBy("error").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_distinct("log_name").alias("logs"),
        F.min("started_at").alias("first_at"),
        F.max("started_at").alias("last_at"),
    )


def failure_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every job that failed or never ended: the stage where it broke, its failed tasks, and the datasets that depend on it.

    A job broke in its first stage with a failure reason. Without one, as after a crash, it got as far as its last stage with a finished task.
    """
    # Several branches below read the events; parsing them once is cheaper.
    work_root(spark)
    ev = events(spark, tables_dir).filter("valid").checkpoint()
    history = job_history(ev)
    jobs = history.filter("outcome != 'succeeded'").select("log_name", "job_id", "run_id", "outcome", "error", "outputs")
    task, reason = event_is("TaskEnd"), F.col("e.`Stage Info`.`Failure Reason`")
    failed = task & F.col("e.`Task Info`.Failed")
    stages = (
        ev.filter(task | event_is("StageCompleted"))
        .groupBy("log_name", F.when(task, F.col("e.`Stage ID`")).otherwise(F.col("e.`Stage Info`.`Stage ID`")).alias("stage_id"))
        .agg(
            F.max(~task & reason.isNotNull()).alias("broke"),
            F.max(task).alias("ran"),
            F.count_if(failed).alias("failed_tasks"),
            F.sort_array(F.collect_set(F.when(failed, F.col("e.`Task Info`.Host")))).alias("hosts"),
            F.sort_array(F.collect_set(F.when(failed, F.col("e.`Task End Reason`.`Class Name`")))).alias("causes"),
        )
    )
    stages_of = ev.filter(event_is("JobStart")).select("log_name", F.col("e.`Job ID`").alias("job_id"), F.explode("e.`Stage IDs`").alias("stage_id"))
    facts = F.struct("stage_id", "failed_tasks", "hosts", "causes")
    place = stages_of.join(stages, ["log_name", "stage_id"]).groupBy("log_name", "job_id").agg(
        F.coalesce(F.min(F.when(F.col("broke"), facts)), F.max(F.when(F.col("ran"), facts))).alias("at")
    )
    edges = graph.edges_from_jobs(history.filter("outcome = 'succeeded'")).select("source", "target").distinct()
    upstream = graph.upstream_closure(edges).select(F.col("upstream").alias("output"), "dataset")
    written = jobs.select("log_name", "job_id", F.explode("outputs").alias("output"))
    reached = written.select("log_name", "job_id", F.col("output").alias("dataset")).unionByName(written.join(upstream, "output").drop("output"))
    affected = reached.groupBy("log_name", "job_id").agg(F.sort_array(F.collect_set("dataset")).alias("affected"))
    none = F.array().cast("array<string>")
    return jobs.join(place, ["log_name", "job_id"], "left").join(affected, ["log_name", "job_id"], "left").select(
        "log_name", "job_id", "run_id", "outcome", "error", "at.stage_id",
        F.coalesce("at.failed_tasks", F.lit(0)).cast("bigint").alias("failed_tasks"),
        *[F.coalesce(c, none).alias(c.split(".")[-1]) for c in ("at.hosts", "at.causes", "affected")],
    )


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A report card per refresh run: fetch results beside the outcome of the apps that processed it."""
    meta = load(spark, tables_dir, "meta_replies")
    runs = meta.groupBy("run_id").agg(
        F.count_distinct("attempt").alias("attempts"), F.max("attempt").alias("attempt")
    )
    totals = ingest_ops.attempt_totals(meta)
    fetch = load(spark, tables_dir, "fetch_pages").join(runs.select("run_id", "attempt"), ["run_id", "attempt"], "left_semi")
    pages = fetch.groupBy("run_id").agg(
        F.count_distinct(F.when(ingest_ops.is_ok("status"), F.col("page"))).alias("pages_ok"),
        F.count_distinct(F.when(~ingest_ops.is_ok("status"), F.col("worker"))).alias("failed_workers"),
    )
    ev = events(spark, tables_dir)
    jobs = job_history(ev)
    ended_logs = ev.filter(event_is("ApplicationEnd")).select("log_name").distinct()
    log_ok = (
        jobs.groupBy("log_name")
        .agg(F.min(F.col("outcome") == "succeeded").alias("all_ok"))
        .join(ended_logs.withColumn("ended", F.lit(True)), "log_name", "left")
        .select("log_name", (F.col("all_ok") & F.coalesce("ended", F.lit(False))).alias("app_ok"))
    )
    run_logs = jobs.filter(F.col("run_id").isNotNull()).select("run_id", "log_name").distinct().join(log_ok, "log_name")
    apps = run_logs.groupBy("run_id").agg(F.count(F.lit(1)).alias("apps"), F.count_if("app_ok").alias("apps_ok"))
    out = (
        runs.join(totals, ["run_id", "attempt"], "left")
        .join(pages, "run_id", "left")
        .join(apps, "run_id", "left")
    )
    return out.select(
        "run_id",
        "attempts",
        ingest_ops.planned_page_count(F.col("total")).alias("pages_planned"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pages_ok", "failed_workers", "apps", "apps_ok")],
    )


def dataset_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run and dataset: whether the run refreshed it, and how old the data is that readers see."""
    jobs = run_history(spark, tables_dir).filter(F.col("run_id").isNotNull())
    runs = jobs.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    writes = jobs.select("run_id", "ended_at", "outcome", F.explode("outputs").alias("dataset"))
    done = (
        writes.filter(F.col("outcome") == "succeeded")
        .groupBy("run_id", "dataset")
        .agg(F.max("ended_at").alias("ended_at"), F.lit(True).alias("refreshed"))
    )
    # The report itself has a row for every run of every dataset; both lists are short.
    every = runs.crossJoin(writes.select("dataset").distinct()).join(done, ["run_id", "dataset"], "left")
    order = Window.partitionBy("dataset").orderBy(F.col("started_at").asc_nulls_last(), "run_id")
    placed = every.withColumn("_n", F.row_number().over(order))
    latest = F.last(F.when(F.col("refreshed"), F.struct("run_id", "ended_at", "_n")), ignorenulls=True)
    seen = placed.withColumn("_s", latest.over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return seen.select(
        "run_id",
        "dataset",
        F.coalesce("refreshed", F.lit(False)).alias("refreshed"),
        F.col("_s.run_id").alias("source_run_id"),
        F.col("_s.ended_at").alias("written_at"),
        (F.col("_n") - F.col("_s._n")).cast("bigint").alias("runs_behind"),
    )
