"""Long reply bodies are parsed once and reach Python a few at a time."""

from __future__ import annotations

from contextlib import redirect_stdout
from io import StringIO
from kegstack.plans.ingest import worker_throughput


def test_worker_throughput_parses_each_body_once(spark, sf001):
    plan = StringIO()
    with redirect_stdout(plan):
        worker_throughput(spark, sf001).explain()
    # The records, and two looks at whether the body is one whole JSON value.
    assert plan.getvalue().count("from_json(") == 3
