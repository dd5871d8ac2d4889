"""What the change feed tells about single values: who set them, and how listings change their type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegstack.functions.text import trim_unicode
from kegstack.operators.edits import OPS
from kegstack.plans.edits import feed
from kegstack.schema import EDIT_FIELDS

_DAY = 86_400_000_000  # microseconds


def with_previous(edits: DataFrame, fields: list[str]) -> DataFrame:
    """Add ``previous``: ``fields`` of the listing's edit directly before, in order of ``(changed_at, edit_id)``; NULL for its first.

    Edits are dealt by listing and day, so that a listing with very many edits does not fill one task. Each
    day opens with a copy of the last edit before it.
    """
    dealt = edits.withColumn("_day", F.floor(F.unix_micros("changed_at") / F.lit(_DAY)))
    place = F.struct("changed_at", "edit_id", F.struct(*fields).alias("at"))
    last = dealt.groupBy("listing_id", "_day").agg(F.max(place)["at"].alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("listing_id").orderBy("_day"))
    openings = last.withColumn("_last", before).filter(F.col("_last").isNotNull())
    openings = openings.select("listing_id", "_day", *[F.col("_last")[c].alias(c) for c in fields], F.lit(True).alias("_opens"))
    rows = dealt.withColumn("_opens", F.lit(False)).unionByName(openings, allowMissingColumns=True)
    order = Window.partitionBy("listing_id", "_day").orderBy(F.desc("_opens"), "changed_at", "edit_id")
    # Field by field: the lag of a struct would send every value through the shuffle twice.
    before = F.struct(*[F.lag(c).over(order).alias(c) for c in fields])
    rows = rows.withColumn("previous", F.when(F.lag("_opens").over(order).isNotNull(), before))
    return rows.filter(~F.col("_opens")).drop("_day", "_opens")


def value_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every current value of a listing: the edit that introduced it, its time and source, and the value it replaced.

    A value's introduction is the last edit that changed it. A delete ends all values, so the next upsert introduces each anew.
    """
    edits = with_previous(feed(spark, tables_dir).filter(F.col("op").isin(*OPS)), ["op", *EDIT_FIELDS])
    kept = F.coalesce(F.col("previous.op") == "upsert", F.lit(False))

    def introduction(name: str):
        told = F.struct("changed_at", "edit_id", "source", F.col(name).alias("value"), F.when(kept, F.col("previous")[name]).alias("previous_value"))
        return F.max(F.when((F.col("op") == "upsert") & ~(kept & F.col(name).eqNullSafe(F.col("previous")[name])), told))

    found = edits.groupBy("listing_id").agg(
        F.max(F.struct("changed_at", "edit_id", "op"))["op"].alias("op"),
        F.array(*[F.struct(F.lit(c).alias("column_name"), introduction(c).alias("by")) for c in EDIT_FIELDS]).alias("values"),
    )
    each = found.filter("op = 'upsert'").select("listing_id", F.explode("values").alias("v"))
    return each.select("listing_id", "v.column_name", *[f"v.by.{c}" for c in ("value", "edit_id", "changed_at", "source", "previous_value")])


def type_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often listings change from one brewery type to another, and how long they held the earlier one.

    Types that differ only in case or surrounding white space are the same. A delete ends a listing's sequence.
    """
    edits = feed(spark, tables_dir).filter(F.col("op").isin(*OPS))
    edits = edits.select("listing_id", "edit_id", "changed_at", "op", F.lower(trim_unicode("brewery_type")).alias("type"))
    follows = F.coalesce(F.col("previous.op") == "upsert", F.lit(False))
    same = follows & F.col("type").eqNullSafe(F.col("previous.type"))
    # Each stretch of one type begins with a row here; the one before began the type that it ends.
    begun = with_previous(edits, ["op", "type"]).filter((F.col("op") == "upsert") & ~same).withColumn("changes", follows)
    begun = with_previous(begun.drop("previous"), ["changed_at", "type"]).filter("changes")
    held = (F.unix_micros("changed_at") - F.unix_micros("previous.changed_at")) / F.lit(_DAY)
    return begun.groupBy(F.col("previous.type").alias("from_type"), F.col("type").alias("to_type")).agg(
        F.count("*").alias("transitions"), F.count_distinct(F.struct("listing_id")).alias("listings"), F.avg(held).alias("avg_days_held")
    )
