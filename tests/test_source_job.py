"""The job from a source to landed lines, over files that stand for the source's replies."""

from __future__ import annotations

import os
import tempfile

import pytest

from kegstack.plans import layers
from kegstack.plans.source import fetch_and_land


@pytest.mark.parametrize(
    "policy, landed", [("fail", []), ("drop_worker", [2, 4]), ("drop_page", [1, 2, 4])]
)
def test_a_failed_page_under_each_policy(spark, policy, landed):
    folder = tempfile.mkdtemp(prefix="source-")
    # Made-up replies for the test: run 7 lacks page 3, run 8 has no total.
    replies = {"7-total": '{"total": "700"}', **{f"7-{p}": f'[{{"id":\n"r{p}"}}]' for p in (1, 2, 4)}, "8-total": "{}", "8-1": "[]"}
    for name, text in replies.items():
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    s = layers.new_settings(spark, folder, "source")
    runs = spark.createDataFrame([(7,), (8,)], "run_id long")
    total, pages = ({"url": f"file://{folder}/{{run_id}}-{part}"} for part in ("total", "{page}"))
    got = fetch_and_land(spark, s, runs, total, pages, policy, workers=2, pause=0.0).collect()
    assert sorted((r.run_id, r.page, r.landed, r.bytes) for r in got) == [
        (7, p, p in landed, 14 if p in landed else None) for p in (1, 2, 3, 4)
    ]
    lines = sorted(r.body for r in layers.read_landed_lines(spark, s).collect())
    assert lines == [f'[{{"id": "r{p}"}}]' for p in landed]
    audit = {r.worker: (r.requests, r.succeeded, r.failed_pages) for r in spark.table(f"{s.landing_namespace}.fetch_audit").collect()}
    assert audit == {0: (2, 1, [3]), 1: (2, 2, [])}
