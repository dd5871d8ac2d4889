"""Fetch a paged JSON source on the executors.

``PagedSource`` is a Python data source: one input partition per worker, so
every worker's requests run as one Spark task. A worker fetches pages
``worker + 1, worker + 1 + workers, ...`` of a run in order and pauses after each
request. It serves several runs side by side: while one run's pause lasts, it asks for
the other runs' pages. Without pauses, every run has tasks of its own. A request that raises or times out gives a row with a NULL status and
the error text; a reply that is not 200 gives its status and body with an error
text. There are no retries here: a failed page is visible to the audit and the
failure policy.

Fetching runs inside a lazy plan, so every action would fetch again;
``fetch_pages`` therefore writes the fetched rows once to a staging folder and
returns that copy, so the audit and the landing read the same replies. Task
retries and speculative tasks repeat requests; the request rate is bounded by
the number of workers running at once.
"""

from __future__ import annotations

import itertools
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from kegstack.session import ship_package

FETCH_SCHEMA = "run_id bigint, page int, worker int, status int, body string, error string"
_ARROW_SCHEMA = pa.schema(
    [("run_id", pa.int64()), ("page", pa.int32()), ("worker", pa.int32()), ("status", pa.int32()), ("body", pa.string()), ("error", pa.string())]
)

#: Runs that one task serves side by side; their requests together should fit into one pause.
RUNS_PER_TASK = 8

# Headers sent with every request: the source serves JSON.
JSON_HEADERS = {"Accept": "application/json", "Content-Type": "application/json"}


class HttpTransport:
    """GET ``url`` (a template with ``{run_id}``, ``{page}`` and ``{per_page}``); file:// URLs read local files."""

    def __init__(self, url: str, headers: dict[str, str] | None = None, timeout: float = 30.0):
        self.url = url
        self.headers = dict(headers or JSON_HEADERS)
        self.timeout = timeout

    def get(self, run_id: int, page: int, per_page: int) -> tuple[int, str]:
        url = self.url.format(run_id=run_id, page=page, per_page=per_page)
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as reply:
                status = getattr(reply, "status", None)
                return (200 if status is None else int(status)), reply.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", errors="replace")


class _WorkerPartition(InputPartition):
    """One worker's share of some runs, given as ``(run_id, pages)``."""

    def __init__(self, worker: int, runs: Sequence[tuple[int, int]]):
        super().__init__((worker, tuple(runs)))
        self.worker, self.runs = worker, tuple(runs)


class PagedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport):
        self.plan = [(int(run_id), int(pages)) for run_id, pages in json.loads(options["plan"]) if pages is not None]
        self.workers = int(options.get("workers", "10"))
        self.per_page = int(options.get("per_page", "200"))
        self.pause = float(options.get("pause", "1.0"))
        self.transport = transport

    def partitions(self) -> Sequence[InputPartition]:
        together = RUNS_PER_TASK if self.pause > 0 else 1
        out = []
        for at in range(0, len(self.plan), together):
            for worker in range(self.workers):
                runs = [(run_id, pages) for run_id, pages in self.plan[at : at + together] if pages > worker]
                if runs:
                    out.append(_WorkerPartition(worker, runs))
        return out

    def read(self, partition: _WorkerPartition | None) -> Iterator[pa.RecordBatch]:
        """One batch per reply, so a worker never holds more than one body."""
        if partition is None:  # Spark's stand-in if there is nothing to fetch
            return
        free_at = dict.fromkeys((run_id for run_id, _ in partition.runs), 0.0)
        for page in itertools.count(partition.worker + 1, self.workers):
            runs = [run_id for run_id, pages in partition.runs if page <= pages]
            if not runs:
                return
            for run_id in runs:
                time.sleep(max(0.0, free_at[run_id] - time.monotonic()))
                reply = self._ask(run_id, page)
                free_at[run_id] = time.monotonic() + self.pause
                row = (run_id, page, partition.worker, *reply)
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW_SCHEMA)], schema=_ARROW_SCHEMA)

    def _ask(self, run_id: int, page: int) -> tuple[int | None, str | None, str | None]:
        try:
            status, body = self.transport.get(run_id, page, self.per_page)
            return status, body, None if status == 200 else f"HTTP status {status}"
        except Exception as exc:  # any failure marks the page failed, with its text
            return None, None, f"{type(exc).__name__}: {exc}"


class PagedSource(DataSource):
    """Options: ``plan`` (JSON list of [run_id, pages]), ``workers``, ``per_page``, ``pause``, ``url``, ``headers``."""

    @classmethod
    def name(cls) -> str:
        return "paged"

    def schema(self) -> str:
        return FETCH_SCHEMA

    def transport(self):
        headers = json.loads(self.options["headers"]) if "headers" in self.options else None
        return HttpTransport(self.options["url"], headers)

    def reader(self, schema) -> DataSourceReader:
        return PagedReader(dict(self.options), self.transport())


def fetch_pages(
    spark: SparkSession,
    plan: DataFrame,
    stage_path: str,
    source: type[PagedSource] = PagedSource,
    workers: int = 10,
    per_page: int = 200,
    pause: float = 1.0,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Fetch ``plan`` rows ``(run_id, pages)`` with ``workers`` workers per run, stage the replies once, return them.

    The plan holds one row per run (a handful of rows), so it is passed to the
    source as an option; the pages themselves are only ever produced on executors.
    """
    runs = [[r["run_id"], r["pages"]] for r in plan.select("run_id", "pages").collect()]
    ship_package(spark, "kegstack")
    ship_package(spark, source.__module__.split(".")[0])
    spark.dataSource.register(source)
    reader = (
        spark.read.format(source.name())
        .option("plan", json.dumps(runs))
        .option("workers", str(workers))
        .option("per_page", str(per_page))
        .option("pause", str(pause))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    reader.load().write.mode("errorifexists").parquet(stage_path)
    return spark.read.parquet(stage_path)
