"""Schemas of the listing records and the tables built from them."""

from pyspark.sql import types as T

# The 16 fields of one listing record, in the order the source serves them.
LISTING_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
    "street",
)

# Every field but the key: what a listing's version is made of.
VALUE_FIELDS = tuple(f for f in LISTING_FIELDS if f != "id")

# Columns that become doubles in the clean table.
COORDINATES = ("longitude", "latitude")

# Raw record: every field is nullable text, applied on read and never inferred.
RAW_RECORD = T.StructType([T.StructField(f, T.StringType(), True) for f in LISTING_FIELDS])

# Clean record: the same columns with coordinates as doubles.
CLEAN_RECORD = T.StructType(
    [
        T.StructField(f, T.DoubleType() if f in COORDINATES else T.StringType(), True)
        for f in LISTING_FIELDS
    ]
)

# Listing columns that a change-feed upsert carries (a full image of the listing).
EDIT_FIELDS = (
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
)

# Brewery types the source documents; anything else counts as unknown.
KNOWN_TYPES = (
    "micro",
    "nano",
    "regional",
    "brewpub",
    "large",
    "planning",
    "bar",
    "contract",
    "proprietor",
    "closed",
)

# Records per page the source serves.
PAGE_SIZE = 200
