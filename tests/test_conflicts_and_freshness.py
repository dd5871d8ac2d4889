"""Conflicts between sources and the age of datasets, against plain loops over all rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from kegstack.plans import eventlog


def test_freshness_equals_a_walk_over_the_runs(spark, sf0001):
    jobs = [r for r in eventlog.run_history(spark, sf0001).collect() if r.run_id is not None]
    start = {}
    for r in jobs:
        start[r.run_id] = min(start.get(r.run_id, r.started_at), r.started_at)
    want = set()
    for name in {d for r in jobs for d in r.outputs}:
        source, written, behind = None, None, None
        for run in sorted(start, key=lambda run: (start[run], run)):
            ends = [r.ended_at for r in jobs if r.run_id == run and r.outcome == "succeeded" and name in r.outputs]
            if ends:
                source, written, behind = run, max(ends), 0
            elif source is not None:
                behind += 1
            want.add((run, name, bool(ends), source, written, behind))
    got = eventlog.dataset_freshness(spark, sf0001).collect()
    assert len(got) == len(want) > 0 and {tuple(r) for r in got} == want
