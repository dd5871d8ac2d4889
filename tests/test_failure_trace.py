"""Where jobs broke, against a plain pass over each log."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from helpers import rows, same_rows
from kegstack.plans import eventlog
from kegstack.sources.tables import load


def _valid(line):
    try:
        return json.loads(line)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("table_set", ["sf0.001", "sf0.01", "odd"])
def test_failures_are_traced_to_their_stage(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    logs = defaultdict(list)
    for r in load(spark, folder, "job_log_lines").collect():
        if isinstance(event := _valid(r.line), dict):
            logs[r.log_name].append(event)
    below = defaultdict(set)
    for r in eventlog.lineage_upstream(spark, folder).collect():
        below[r.upstream].add(r.dataset)
    want = []
    for job in eventlog.run_history(spark, folder).filter("outcome != 'succeeded'").collect():
        events = logs[job.log_name]
        own = {s for e in events if e["Event"] == "SparkListenerJobStart" and e["Job ID"] == job.job_id for s in e["Stage IDs"]}
        broke = {e["Stage Info"]["Stage ID"] for e in events if e["Event"] == "SparkListenerStageCompleted" and e["Stage Info"].get("Failure Reason") is not None}
        tasks = [e for e in events if e["Event"] == "SparkListenerTaskEnd" and e["Stage ID"] in own]
        stage = min(own & broke, default=max((e["Stage ID"] for e in tasks), default=None))
        failed = [e for e in tasks if e["Stage ID"] == stage and e["Task Info"].get("Failed")]
        hosts = sorted({e["Task Info"]["Host"] for e in failed} - {None})
        causes = sorted({e["Task End Reason"].get("Class Name") for e in failed} - {None})
        affected = sorted(set(job.outputs).union(*(below[o] for o in job.outputs)))
        want.append((job.log_name, job.job_id, job.run_id, job.outcome, job.error, stage, len(failed), hosts, causes, affected))
    assert same_rows(rows(eventlog.failure_trace(spark, folder)), want)
    assert want or table_set != "sf0.01"
