"""Queries over the clean listing table built from landed lines.

The clean rows (``silver_rows``) come from the lines the landing layer keeps for
every run: read with the fixed schema, every string trimmed, coordinates cast
leniently, one row per trimmed id with a deterministic tiebreak. Per-run
snapshots apply the same cleaning to one run's lines alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kegstack.functions.geo import valid_point
from kegstack.functions.text import normalize_name, phone_digits, trim_unicode, url_host
from kegstack.operators import clean, geo, graph
from kegstack.operators.classify import fit_type_model, predict_types
from kegstack.operators import ingest as ingest_ops
from kegstack.plans.ingest import landed_pages
from kegstack.schema import COORDINATES, KNOWN_TYPES, LISTING_FIELDS, VALUE_FIELDS
from kegstack.session import work_root
from kegstack.sources.pages import is_corrupt_row, records_from_bodies
from kegstack.sources.tables import load

def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of every landed line with the run and page they came from (not yet cleaned)."""
    return records_from_bodies(landed_pages(spark, tables_dir), keep=("run_id", "page"))


def landed_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records trimmed and cast, with run and page."""
    return clean.clean_records(landed_records(spark, tables_dir))


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean listing table: one row per trimmed id over all landed runs."""
    return clean.dedup_by_key(landed_clean(spark, tables_dir).drop("run_id", "page"), ["id"])


def run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(run_id, run_at)``: time of the first metadata request of each run's highest attempt."""
    meta = load(spark, tables_dir, "meta_replies")
    latest = meta.join(ingest_ops.highest_attempts(meta), ["run_id", "attempt"], "left_semi")
    return latest.groupBy("run_id").agg(F.min("requested_at").alias("run_at"))


def run_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's own clean snapshot: one row per (run_id, id) with the clean tiebreak."""
    return clean.dedup_by_key(landed_clean(spark, tables_dir).drop("page"), ["run_id", "id"])


def run_snapshot(spark: SparkSession, tables_dir: str, run_id: int) -> DataFrame:
    """One run's own clean snapshot, dealt by ``id`` alone, so that a join by id moves no row again."""
    rows = landed_clean(spark, tables_dir).filter(F.col("run_id") == run_id)
    return clean.dedup_by_key(rows.drop("run_id", "page"), ["id"])


def latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each id's record from the newest run holding it, then the highest page, with all fields and its ``run_id``."""
    rows = landed_clean(spark, tables_dir).join(run_times(spark, tables_dir), "run_id", "left")
    rows = rows.withColumn("_newest", -F.unix_micros("run_at")).withColumn("_page", -F.col("page"))
    best = clean.dedup_by_key(rows.drop("run_at", "page"), ["id"], order_by=["_newest", "_page", *VALUE_FIELDS])
    return best.drop("_newest", "_page")


def landed_latest_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per id from all runs, taken from the newest run holding it, then the highest page."""
    return latest_records(spark, tables_dir).select(
        "id", "run_id", "name", "brewery_type", "address_1", "city", "state_province", "postal_code",
        "country", "longitude", "latitude", "phone", "website_url",
    )


def _two_latest_runs(spark: SparkSession, tables_dir: str) -> tuple[int, int]:
    runs = (
        landed_pages(spark, tables_dir).select("run_id").distinct()
        .join(run_times(spark, tables_dir), "run_id")
        .orderBy(F.desc("run_at"), F.desc("run_id"))
        .limit(2)
        .collect()
    )
    if len(runs) < 2:
        raise ValueError("a snapshot comparison needs two landed runs")
    return runs[1]["run_id"], runs[0]["run_id"]


def snapshot_diff(
    spark: SparkSession, tables_dir: str, run_a: int | None = None, run_b: int | None = None
) -> DataFrame:
    """Listings added, removed or changed between two runs' snapshots (default: the two latest runs)."""
    if run_a is None or run_b is None:
        run_a, run_b = _two_latest_runs(spark, tables_dir)
    snaps = run_snapshots(spark, tables_dir).filter(F.col("id").isNotNull())
    a = snaps.filter(F.col("run_id") == run_a).select("id", *[F.col(c).alias(f"a_{c}") for c in VALUE_FIELDS], F.lit(True).alias("_in_a"))
    b = snaps.filter(F.col("run_id") == run_b).select("id", *[F.col(c).alias(f"b_{c}") for c in VALUE_FIELDS], F.lit(True).alias("_in_b"))
    j = a.join(b, "id", "full_outer")
    diff = F.array_compact(
        F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in VALUE_FIELDS])
    )
    change = (
        F.when(F.col("_in_a").isNull(), "added")
        .when(F.col("_in_b").isNull(), "removed")
        .when(F.size(diff) > 0, "changed")
    )
    out = j.select("id", change.alias("change"), F.when(change == "changed", diff).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
    return out.filter(F.col("change").isNotNull())


def listing_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history per listing: a version per span of runs with unchanged values."""
    snaps = run_snapshots(spark, tables_dir).filter(F.col("id").isNotNull()).join(run_times(spark, tables_dir), "run_id")
    by_time = Window.partitionBy("id").orderBy("run_at", "run_id")
    values = F.struct(*VALUE_FIELDS)
    marked = snaps.withColumn("_v", values).withColumn("_prev", F.lag("_v").over(by_time))
    marked = marked.withColumn("_start", F.col("_prev").isNull() | ~F.col("_v").eqNullSafe(F.col("_prev")))
    starts = marked.filter("_start").withColumn("version", F.row_number().over(by_time).cast("int"))
    nxt = Window.partitionBy("id").orderBy("version")
    return starts.select(
        "id",
        "version",
        F.col("run_at").alias("valid_from"),
        F.lead("run_at").over(nxt).alias("valid_to"),
        F.lead("run_at").over(nxt).isNull().alias("current"),
        "name",
        "brewery_type",
        "phone",
        "website_url",
    )


def run_type_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per brewery type in each run's own snapshot, with the run's time."""
    counts = run_snapshots(spark, tables_dir).groupBy("run_id", "brewery_type").agg(F.count(F.lit(1)).alias("listings"))
    return counts.join(run_times(spark, tables_dir), "run_id", "left").select("run_id", "run_at", "brewery_type", "listings")


def quarantine_reasons(trimmed: DataFrame) -> DataFrame:
    """Add ``reasons``: why a trimmed raw record cannot be used as is, in a fixed order.

    The parsed coordinates and the corrupt-row test are computed once in their own
    projection, and the reasons are built from those plain columns.
    """
    flags = trimmed.select(
        "*",
        is_corrupt_row().alias("_corrupt"),
        F.col("longitude").try_cast("double").alias("_lon"),
        F.col("latitude").try_cast("double").alias("_lat"),
    )
    lon, lat, corrupt = F.col("_lon"), F.col("_lat"), F.col("_corrupt")
    out_of_range = (lat.isNotNull() & (F.isnan(lat) | ~lat.between(-90.0, 90.0))) | (
        lon.isNotNull() & (F.isnan(lon) | ~lon.between(-180.0, 180.0))
    )
    reasons = [
        F.when(corrupt, "corrupt"),
        F.when(~corrupt & F.col("id").isNull(), "null_id"),
        F.when(F.col("id") == "", "blank_id"),
        F.when(F.col("longitude").isNotNull() & lon.isNull(), "bad_longitude"),
        F.when(F.col("latitude").isNotNull() & lat.isNull(), "bad_latitude"),
        F.when(out_of_range, "out_of_range"),
    ]
    return flags.withColumn("reasons", F.array_compact(F.array(*reasons))).drop("_corrupt", "_lon", "_lat")


def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records set aside before cleaning, each with its reasons."""
    trimmed = clean.trim_strings(landed_records(spark, tables_dir))
    flagged = quarantine_reasons(trimmed).select("run_id", "page", "id", "reasons")
    return flagged.filter(F.size("reasons") > 0)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per run and reason, beside the run's landed record count (one scan)."""
    flagged = quarantine_reasons(clean.trim_strings(landed_records(spark, tables_dir))).select("run_id", "reasons")
    fanned = flagged.select(
        "run_id", F.explode(F.array_union(F.array(F.lit("*")), F.col("reasons"))).alias("reason")
    )
    counts = fanned.groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.filter(F.col("reason") == "*").select("run_id", F.col("records").alias("landed"))
    return counts.filter(F.col("reason") != "*").join(totals, "run_id")


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids whose landed records disagree: rows, distinct versions and runs per id."""
    rows = landed_clean(spark, tables_dir).filter(F.col("id").isNotNull())
    per = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*VALUE_FIELDS)).alias("versions"),
        F.count_distinct("run_id").alias("runs"),
    )
    return per.filter(F.col("versions") >= 2)


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the clean table: rows, NULLs, blank strings and distinct values."""
    rows = silver_rows(spark, tables_dir)
    parts = []
    for c in LISTING_FIELDS:
        if c in COORDINATES:
            v = F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).cast("string")
            parts += [F.lit(c), v, F.lit(False)]
        else:
            parts += [F.lit(c), F.col(c), F.lit(True)]
    stacked = rows.select(F.stack(F.lit(len(LISTING_FIELDS)), *parts).alias("column_name", "value", "is_text"))
    return stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.col("is_text") & (F.col("value") == "")).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
    )


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = silver_rows(spark, tables_dir)
    return rows.filter(valid_point(F.col("latitude"), F.col("longitude")))


def geo_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per 0.1-degree grid cell."""
    pts = _points(spark, tables_dir)
    return pts.groupBy(
        F.floor(F.col("latitude") * 10).cast("int").alias("lat_cell"),
        F.floor(F.col("longitude") * 10).cast("int").alias("lon_cell"),
    ).agg(F.count(F.lit(1)).alias("listings"))


def _pair_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    pts = _points(spark, tables_dir).filter(F.col("id").isNotNull())
    pts = pts.filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
    return pts.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def nearby_pairs(spark: SparkSession, tables_dir: str, radius: float = 100.0) -> DataFrame:
    """Pairs of distinct listings within ``radius`` metres (grid-bucketed spatial self-join)."""
    return geo.pairs_within(_pair_points(spark, tables_dir), radius)


def nearest_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listing's nearest other listing and the distance to it."""
    return geo.nearest_neighbors(_pair_points(spark, tables_dir))


def _exact_mean(col: str):
    """Mean summed as a decimal: exact for coordinates, so the result does not depend on row order."""
    return F.avg(F.col(col).cast("decimal(38,18)")).cast("double")


def city_centroid_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing coordinates filled with the mean position of the same city's listings."""
    rows = silver_rows(spark, tables_dir)
    place = ["country", "state_province", "city"]
    donors = (
        rows.filter(valid_point(F.col("latitude"), F.col("longitude")))
        .filter(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
        .filter(F.col("country").isNotNull() & F.col("state_province").isNotNull() & F.col("city").isNotNull())
        .groupBy(*place)
        .agg(_exact_mean("latitude").alias("_lat"), _exact_mean("longitude").alias("_lon"))
    )
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    j = rows.join(donors, place, "left")
    fill = missing & F.col("_lat").isNotNull()
    return j.select(
        "id",
        F.when(fill, F.col("_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(fill, F.col("_lon")).otherwise(F.col("longitude")).alias("longitude"),
        fill.alias("imputed"),
    )


def coordinate_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose coordinates are missing, impossible, swapped or outside their state's box."""
    rows = silver_rows(spark, tables_dir)
    bounds = load(spark, tables_dir, "area_bounds").dropDuplicates(["country", "state_province"])
    j = rows.join(bounds, ["country", "state_province"], "left")
    lat, lon = F.col("latitude"), F.col("longitude")

    def inside(y, x):
        return y.between(F.col("min_latitude"), F.col("max_latitude")) & x.between(
            F.col("min_longitude"), F.col("max_longitude")
        )

    issue = (
        F.when(lat.isNull() | lon.isNull(), "missing")
        .when(~valid_point(lat, lon), "out_of_range")
        .when(F.col("min_latitude").isNull(), "unknown_area")
        .when(inside(lat, lon), None)
        .when(inside(lon, lat), "swapped")
        .otherwise("outside_area")
    )
    out = j.select("id", "country", "state_province", "longitude", "latitude", issue.alias("issue"))
    return out.filter(F.col("issue").isNotNull())


def type_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Brewery type values that differ only in case or surrounding white space."""
    rows = silver_rows(spark, tables_dir).filter(F.col("brewery_type").isNotNull())
    grouped = rows.groupBy(F.lower(trim_unicode("brewery_type")).alias("normalized")).agg(
        F.sort_array(F.collect_set("brewery_type")).alias("variants"), F.count(F.lit(1)).alias("listings")
    )
    return grouped.filter(F.size("variants") >= 2)


def _shared(rows: DataFrame, key_cols: list, id_col: str = "id") -> DataFrame:
    grouped = rows.groupBy(*key_cols).agg(F.sort_array(F.collect_set(id_col)).alias("ids"))
    return grouped.filter(F.size("ids") >= 2).withColumn("listings", F.size("ids").cast("bigint"))


def phone_keys(rows: DataFrame) -> DataFrame:
    digits = rows.filter(F.col("id").isNotNull() & F.col("phone").isNotNull()).select(
        "id", phone_digits("phone").alias("phone_digits")
    )
    return digits.filter(F.length("phone_digits") >= 7)


def host_keys(rows: DataFrame) -> DataFrame:
    hosts = rows.filter(F.col("website_url").isNotNull() & (F.col("website_url") != "")).select(
        "id", "country", url_host("website_url").alias("host")
    )
    return hosts.filter(F.col("host") != "")


def name_keys(rows: DataFrame) -> DataFrame:
    named = rows.filter(F.col("id").isNotNull() & F.col("name").isNotNull() & F.col("postal_code").isNotNull())
    return named.select("id", normalize_name("name").alias("norm_name"), "postal_code")


def phone_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone numbers (digits only) shared by two or more listing ids."""
    return _shared(phone_keys(silver_rows(spark, tables_dir)), ["phone_digits"])


def website_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and distinct countries per website host."""
    return host_keys(silver_rows(spark, tables_dir)).groupBy("host").agg(
        F.count(F.lit(1)).alias("listings"), F.count_distinct("country").alias("countries")
    )


def name_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized name and postal code pairs held by two or more ids."""
    return _shared(name_keys(silver_rows(spark, tables_dir)), ["norm_name", "postal_code"])


def listing_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of listings linked by shared phone, website host, or name and postal code."""
    rows = silver_rows(spark, tables_dir).filter(F.col("id").isNotNull())
    links = (
        phone_keys(rows).select("id", F.concat(F.lit("p|"), "phone_digits").alias("key"))
        .unionByName(host_keys(rows).select("id", F.concat(F.lit("h|"), "host").alias("key")))
        .unionByName(
            name_keys(rows).select("id", F.concat(F.lit("n|"), "norm_name", F.lit("\u0000"), "postal_code").alias("key"))
        )
    )
    comps = graph.connected_components(links, node="id", key="key")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = comps.join(sizes, "component").filter(F.col("cluster_size") >= 2)
    return out.select("id", F.col("component").alias("cluster_id"), "cluster_size")


def sample_per_type(spark: SparkSession, tables_dir: str, k: int = 50, seed: int = 7) -> DataFrame:
    """Up to ``k`` clean listings per brewery type, chosen by a seeded hash of the row.

    The same seed on the same rows picks the same sample whatever the partitioning;
    a per-type ``row_number() <= k`` is limited map-side, so a large type is never
    sorted whole in one task.
    """
    rows = silver_rows(spark, tables_dir)
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in LISTING_FIELDS])
    ranked = rows.withColumn(
        "_r", F.row_number().over(Window.partitionBy("brewery_type").orderBy(draw, F.col("id").asc_nulls_last()))
    )
    return ranked.filter(F.col("_r") <= k).select("id", "brewery_type", "name", "country")


def labelled(rows: DataFrame) -> DataFrame:
    """Rows with their brewery-type label (white space trimmed, lower-cased) when it is a known type."""
    label = F.lower(trim_unicode("brewery_type"))
    return rows.withColumn("label", F.when(label.isin(*KNOWN_TYPES), label))


def type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted brewery type for clean listings whose type is missing or unknown."""
    work_root(spark)
    rows = labelled(silver_rows(spark, tables_dir)).checkpoint(eager=True)
    model = fit_type_model(rows.filter(F.col("label").isNotNull()))
    return predict_types(model, rows.filter(F.col("label").isNull()))

