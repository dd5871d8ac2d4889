"""Cleaning operators: trim text, cast coordinates leniently, keep one row per key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegstack.functions.text import lenient_double, trim_spaces
from kegstack.schema import COORDINATES


def trim_strings(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Trim U+0020 from both ends of every string column (or of ``cols``), in one projection."""
    wanted = set(cols) if cols is not None else None
    out = []
    for field in df.schema.fields:
        is_text = isinstance(field.dataType, T.StringType)
        if is_text and (wanted is None or field.name in wanted):
            out.append(trim_spaces(field.name).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def cast_lenient(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Cast columns to the given types; text that does not convert becomes NULL."""
    types = dict(types) if types is not None else {c: "double" for c in COORDINATES}
    return df.select(
        *[
            (F.col(c).try_cast(types[c]) if types[c] != "double" else lenient_double(c)).alias(c)
            if c in types
            else F.col(c)
            for c in df.columns
        ]
    )


def least_row_key(cols: Iterable[str]) -> F.Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last, column by column."""
    parts = []
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    return F.struct(*parts)


def dedup_by_key(df: DataFrame, keys: Iterable[str], order_by: Iterable[str] | None = None) -> DataFrame:
    """Keep one row per key: the least by ``order_by`` (default: every other column in schema order).

    NULL keys form one group. The choice is deterministic, so the result does not
    depend on how the input is partitioned. It runs as a grouped ``min`` over a
    struct, so each map task first reduces its own rows of a key (partial
    aggregation) and a hot key never gathers all its rows in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order_by) if order_by is not None else rest
    tiebreak = order + [c for c in rest if c not in order]
    best = df.groupBy(*keys).agg(F.min(least_row_key(tiebreak)).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(f"v{i}").alias(c) for i, c in enumerate(tiebreak)]).select(
        *df.columns
    )


def clean_records(df: DataFrame) -> DataFrame:
    """Trim every string column, then cast the coordinates to double (the order the clean table uses)."""
    return cast_lenient(trim_strings(df))
