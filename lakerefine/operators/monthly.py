"""The directory by calendar month: how many venues, how many came and went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.schemas import PLACE_FIELDS

#: The levels of the report and the columns that each one groups by.
LEVELS = {"all": [], "type": ["brewery_type"], "state": ["state_province"], "city": ["state_province", "city"]}


def monthly_report(silver: DataFrame) -> DataFrame:
    """Venues per level, month (yyyy-MM) and group of published listings, one
    row per (transaction_date, id).

    `venues` counts distinct ids.  `appeared` counts the ids whose first
    published day lies in the month, in the group they had on that day;
    `vanished` does the same with last days.  Nothing appears on the first day
    of the table or vanishes on its last, as what lies beyond is unknown.
    """
    begin, end = silver.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    listing = Window.partitionBy("id")
    day = F.col("transaction_date")
    rows = silver.select(
        "id",
        F.substring(day, 1, 7).alias("month"),
        *PLACE_FIELDS,
        ((day == F.min(day).over(listing)) & (day != F.lit(begin))).alias("appeared"),
        ((day == F.max(day).over(listing)) & (day != F.lit(end))).alias("vanished"),
    )
    groups = F.array(
        *(
            F.struct(F.lit(level).alias("level"), *((F.col(c) if c in columns else F.lit(None).cast("string")).alias(c) for c in PLACE_FIELDS))
            for level, columns in LEVELS.items()
        )
    )
    # Spark has the rows of an id together since the window: only the last
    # grouping shuffles, and it is combined before.
    flags = [F.max(c).alias(c) for c in ("appeared", "vanished")]
    per_place = rows.groupBy("id", "month", *PLACE_FIELDS).agg(*flags)
    per_group = per_place.select("id", "month", F.explode(groups).alias("group"), "appeared", "vanished").select("*", "group.*")
    key = ["level", "month", *PLACE_FIELDS]
    return (
        per_group.groupBy("id", *key)
        .agg(*flags)
        .groupBy(*key)
        .agg(F.count("*").alias("venues"), F.count_if("appeared").alias("appeared"), F.count_if("vanished").alias("vanished"))
    )
