"""Sizes of landed runs against a plain count of the landed lines."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest

from kegstack.plans.ingest import landed_pages, landed_run_sizes


def objects(text: str) -> list[dict]:
    try:
        found = json.loads(text)
    except ValueError:
        return []
    found = found if isinstance(found, list) else [found]
    return found if all(isinstance(x, dict) for x in found) else []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_sizes_equal_a_plain_count(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    lines = defaultdict(list)
    for r in landed_pages(spark, tables).collect():
        lines[r.run_id].append(r.body or "")
    got = {r.run_id: tuple(r)[1:] for r in landed_run_sizes(spark, tables).collect()}
    assert set(got) == {r.run_id for r in spark.read.parquet(f"{tables}/meta_replies.parquet").select("run_id").distinct().collect()}
    for run, found in got.items():
        records = [x for t in lines[run] for x in objects(t)]
        ids = {str(x["id"]).strip(" ") for x in records if x.get("id") is not None}
        assert found == (len(lines[run]), len(records), sum(len(t.encode()) for t in lines[run]), len(ids))
