"""Column lists and declared schemas of the three layers."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen text fields of a landed record, in the feed's order.
BRONZE_FIELDS = [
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
    "created_at",
    "updated_at",
]

# The eleven columns the cleaning job keeps, in its order.
CLEAN_FIELDS = [
    "id",
    "name",
    "brewery_type",
    "address_1",
    "city",
    "state_province",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
]

PLACE_FIELDS = ["brewery_type", "state_province", "city"]

BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in BRONZE_FIELDS]
    + [T.StructField("transaction_date", T.StringType())]
)

BRONZE_TABLE_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields + [T.StructField("source_file", T.StringType())]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in ("longitude", "latitude") else T.StringType())
        for c in CLEAN_FIELDS
    ]
    + [T.StructField("transaction_date", T.StringType())]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("brewery_type", T.StringType()),
        T.StructField("state_province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("brewery_count", T.LongType()),
        T.StructField("transaction_date", T.StringType()),
    ]
)


def empty_frame(spark, schema: T.StructType):
    """A typed DataFrame with no rows, for jobs whose gate refuses to publish."""
    return spark.createDataFrame([], schema)
