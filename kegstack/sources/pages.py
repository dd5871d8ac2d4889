"""Turn page reply bodies into listing records with the fixed 16-field schema.

Two readers with one meaning:

* ``records_from_bodies`` parses a body column of a DataFrame and keeps any
  provenance columns (run, attempt, page) beside each record.
* ``read_landed`` reads landed text files with Spark's JSON file reader.

Both follow the JSON reader's permissive rules: an array of objects gives one
row per object, one object gives one row, ``[]`` or a blank body gives no row,
and anything else gives one row whose 16 fields are all NULL. Fields match by
exact name; unknown ones are ignored and missing ones are NULL. Numbers keep
their spelling. The schema is always given, never inferred. Only the first reader notices text
behind a complete JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kegstack.functions.text import STRICT_JSON, is_json, one_line, quote_numbers
from kegstack.schema import LISTING_FIELDS, RAW_RECORD

_RECORDS = T.ArrayType(RAW_RECORD)


def is_blank(body: Column) -> Column:
    """NULL, empty or white-space-only body."""
    return body.isNull() | F.regexp_like(body, F.lit(r"^\s*$"))


def record_array(text: Column, parsed: Column) -> Column:
    """The records a one-line body holds; bad JSON or an element that is no object gives one NULL element, blank gives none."""
    none = F.array_compact(F.array(F.lit(None).cast(RAW_RECORD)))
    corrupt = F.array(F.lit(None).cast(RAW_RECORD))
    return F.when(is_blank(text), none).when(parsed.isNull() | F.exists(parsed, lambda r: r.isNull()), corrupt).otherwise(parsed)


def parse_records(text: Column) -> Column:
    """The records of a one-line body; NULL if it is not JSON or neither an object nor an array."""
    return F.when(is_json(text), F.from_json(quote_numbers(text), _RECORDS, STRICT_JSON))


def records_from_bodies(df: DataFrame, body: str = "body", keep: tuple[str, ...] = (), good_only: bool = False) -> DataFrame:
    """One row per listing object in each body, with ``keep`` columns carried along.

    With ``good_only``, bad bodies give no row instead of one without values. The body is parsed once
    in its own projection; the explode then reads the parsed array.
    """
    texts = df.select(*keep, one_line(F.col(body)).alias("_t"))
    parsed = texts.select(*keep, "_t", parse_records(F.col("_t")).alias("_p"))
    exploded = parsed.select(*keep, F.explode(record_array(F.col("_t"), F.col("_p"))).alias("_r"))
    if good_only:
        exploded = exploded.filter(F.col("_r").isNotNull())
    return exploded.select(*keep, *[F.col("_r").getField(f).alias(f) for f in LISTING_FIELDS])


def is_corrupt_row(cols: tuple[str, ...] = LISTING_FIELDS) -> Column:
    """All 16 record fields NULL: the row a bad body produces."""
    return F.coalesce(*[F.col(c) for c in cols]).isNull()


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read landed lines (one reply body per line) with the fixed schema; a missing folder is an error."""
    return spark.read.schema(RAW_RECORD).options(mode="PERMISSIVE", **STRICT_JSON).json(path)
