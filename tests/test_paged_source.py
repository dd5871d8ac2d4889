"""The paged source fetches every planned page on executors; failures become rows, not exceptions."""

from __future__ import annotations

import json
import os
import tempfile
import time

from kegstack.sources.paged import PagedReader, fetch_pages


def test_file_urls_with_a_missing_page(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    for page in (1, 2, 4):
        with open(os.path.join(folder, f"7-{page}.json"), "w") as fh:
            # Made-up reply bodies for the test.
            fh.write(f'[{{"id": "r{page}"}}]')
    plan = spark.createDataFrame([(7, 4)], "run_id long, pages long")
    stage = os.path.join(tempfile.mkdtemp(prefix="stage-"), "fetched")
    got = fetch_pages(
        spark, plan, stage, workers=3, pause=0.0, options={"url": f"file://{folder}/{{run_id}}-{{page}}.json"}
    )
    rows = {r["page"]: r for r in got.collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1]["status"] == 200 and rows[1]["body"] == '[{"id": "r1"}]' and rows[1]["error"] is None
    assert rows[3]["status"] is None and rows[3]["body"] is None and rows[3]["error"]
    assert [rows[p]["worker"] for p in (1, 2, 3, 4)] == [0, 1, 2, 0]


class _Clock:
    """Answers every request and notes when it came."""

    def __init__(self):
        self.asked = []

    def get(self, run_id, page, per_page):
        self.asked.append((run_id, page, time.monotonic()))
        return 200, "[]"


def test_a_worker_serves_other_runs_while_one_pauses():
    source = _Clock()
    runs = [[run_id, 5] for run_id in range(6)]
    reader = PagedReader({"plan": json.dumps(runs), "workers": "2", "pause": "0.2"}, source)
    first, second = reader.partitions()
    got = [b.to_pylist()[0] for b in reader.read(first)]
    assert sorted((r["run_id"], r["page"]) for r in got) == [(run_id, page) for run_id in range(6) for page in (1, 3, 5)]
    assert {b.to_pylist()[0]["page"] for b in reader.read(second)} == {2, 4}
    times = [[at for run, page, at in source.asked if run == run_id and page % 2] for run_id in range(6)]
    assert all(b - a >= 0.2 for one in times for a, b in zip(one, one[1:]))
    # One run after the other would wait 12 times.
    assert max(map(max, times)) - min(map(min, times)) < 1.2
