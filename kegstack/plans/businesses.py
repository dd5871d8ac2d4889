"""Golden records: one best record per business, and which listings belong to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kegstack.functions.text import normalize_name, phone_digits
from kegstack.operators import graph
from kegstack.plans.layers import Settings, new_settings
from kegstack.plans.listings import landed_latest_per_id, run_times
from kegstack.session import work_root
from kegstack.sinks import tables

_PLACE = ("country", "state_province", "city")
_TEXTS = ("name", "brewery_type", "address_1", "city", "state_province", "postal_code", "country", "phone", "website_url")
_COLUMNS = ("name", "brewery_type", "address_1", "city", "state_province", "postal_code", "country", "longitude", "latitude", "phone", "website_url")


def crosswalk(records: DataFrame) -> DataFrame:
    """``id, business_id``: listings in one place with the same name or phone number are one business, transitively.

    The business is named after its least id. Listings without a full place, name and phone stay alone.
    """
    shared = F.explode(
        F.array(
            F.concat(F.lit("name "), normalize_name("name")),
            F.when(F.length(phone_digits("phone")) >= 7, F.concat(F.lit("phone "), phone_digits("phone"))),
        )
    )
    named = records.filter(" AND ".join(f"{c} IS NOT NULL" for c in _PLACE)).select("id", F.struct(*_PLACE).alias("place"), shared.alias("shared"))
    keys = named.filter(F.col("shared").isNotNull() & (F.col("shared") != "name ")).select("id", F.struct("place", "shared").alias("key"))
    found = graph.connected_components(keys, node="id", key="key")
    return records.select("id").join(found, "id", "left").select("id", F.coalesce("component", "id").alias("business_id"))


def golden_records(records: DataFrame, members: DataFrame) -> DataFrame:
    """One row per business with the first usable value of each column, from the newest record on, then by id.

    ``records`` have ``id`` and ``run_at``. Values are chosen by grouped minima, so a chain with very many listings is reduced map-side.
    """
    order = [(-F.unix_micros("run_at")).alias("age"), F.col("id").alias("by")]

    def first(usable, *cols: str):
        return F.min(F.when(usable, F.struct(*order, *cols)))

    point = first(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(), "longitude", "latitude")
    texts = [first(F.col(c).isNotNull() & (F.col(c) != ""), c)[c].alias(c) for c in _TEXTS]
    best = records.join(members, "id").groupBy("business_id").agg(F.sort_array(F.collect_list("id")).alias("ids"), *texts, point.alias("_point"))
    return best.select("business_id", "ids", *[F.col("_point")[c].alias(c) if c in ("longitude", "latitude") else F.col(c) for c in _COLUMNS])


def merge_businesses(spark: SparkSession, settings: Settings) -> None:
    """Publish the tables ``business`` and ``business_crosswalk`` from every id's newest landed record."""
    work_root(spark)
    latest = landed_latest_per_id(spark, settings.tables_dir).filter(F.col("id").isNotNull())
    records = latest.join(run_times(spark, settings.tables_dir), "run_id", "left").checkpoint()
    members = crosswalk(records).checkpoint()
    tables.ensure_namespace(spark, settings.namespace, f"{settings.root}/catalog")
    for name, rows in (("business_crosswalk", members), ("business", golden_records(records, members))):
        tables.ensure_table(spark, f"{settings.namespace}.{name}", rows.schema, f"{settings.root}/{name}", settings.version)
        tables.publish(spark, rows, f"{settings.namespace}.{name}", allow_empty=True)


def golden_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge listings that are the same business, publish both tables, and read the businesses back."""
    settings = new_settings(spark, tables_dir, "businesses")
    merge_businesses(spark, settings)
    return tables.read_table(spark, f"{settings.namespace}.business")
