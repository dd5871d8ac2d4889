"""Origins of values and changes of type against a plain walk over each listing's edits."""

from __future__ import annotations

import os

import pytest
from kegstack.plans import changes


def test_previous_edits_are_read_field_by_field(spark):
    edits = spark.sql("SELECT 'a' AS listing_id, id AS edit_id, timestamp_seconds(id * 50000) AS changed_at, string(id) AS name FROM range(4)")
    found = changes.with_previous(edits, ["name"])
    assert sorted((r.edit_id, r.previous and r.previous.name) for r in found.collect()) == [(0, None), (1, "0"), (2, "1"), (3, "2")]
    assert "lag(name#" in found._jdf.queryExecution().optimizedPlan().toString()  # no second copy of the values is shuffled
