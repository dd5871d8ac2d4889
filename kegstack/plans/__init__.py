"""Query plans: each public function takes a Spark session and the folder of input tables."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, kept beside the query for tests."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
