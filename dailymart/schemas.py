"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

COORDINATES = T.StructType(
    [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
)

# The listing export: one JSON object per line with these sixteen keys.
LISTING = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("minimum_nights", T.LongType()),
        T.StructField("number_of_reviews", T.LongType()),
        T.StructField("last_review", T.DateType()),
        T.StructField("reviews_per_month", T.DoubleType()),
        T.StructField("calculated_host_listings_count", T.LongType()),
        T.StructField("availability_365", T.LongType()),
        T.StructField("updated_date", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("column_19", T.StringType()),
        T.StructField("coordinates", COORDINATES),
        T.StructField("column_20", T.StringType()),
    ]
)
LISTING_COLUMNS = [f.name for f in LISTING.fields]
LISTING_REQUIRED = ("id", "host_id")

# A checked daily drop, as loaded into staging.
STAGED_DROP = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("created_at", T.DateType()),
    ]
)

# The daily CSV header, in its expected order.
DROP_HEADER = ("id", "address", "city", "zip", "created_at")

COMPANIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("created_at", T.DateType()),
        T.StructField("updated_at", T.DateType()),
    ]
)
COMPANY_COLUMNS = [f.name for f in COMPANIES.fields]
COMPANY_ATTRIBUTES = ("address", "city", "zip")

# The city mart; snapshot_date is the partition column and comes last.
MONITORING = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("nb_listings", T.LongType()),
        T.StructField("nb_customers", T.LongType()),
        T.StructField("snapshot_date", T.DateType()),
    ]
)
MONITORING_COLUMNS = ["snapshot_date", "city", "nb_listings", "nb_customers"]

# Whole CSV files as they land: name, text and arrival time.
DROP_FILE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Raw export lines with the date of the export they belong to.
EXPORT_LINE = T.StructType(
    [T.StructField("export_date", T.DateType()), T.StructField("line", T.StringType())]
)

# Drop rows as read from CSV: every field is text.
RAW_DROP = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("created_at", T.StringType()),
    ]
)


def ddl(schema: T.StructType) -> str:
    """Column list of a schema as SQL DDL, for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
