"""Real places behind the feed's spellings: their centres, coordinates that
can be repaired from them, and counts that join spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.numbers import in_range, to_double
from lakerefine.functions.sphere import distance_km
from lakerefine.functions.text import place_key
from lakerefine.session import materialize

PLACE = ["state_key", "city_key"]
#: A venue further than this from its city's centre, in km, is not in the city.
NEAR_KM = 100.0


def valid_point(longitude: Column, latitude: Column) -> Column:
    """Whether both are degrees in range; null and NaN are not."""
    return in_range(longitude, -180, 180) & in_range(latitude, -90, 90)


def medians(values: DataFrame, keys: list[str], column: str) -> DataFrame:
    """The exact median of `column` per group, the mean of the middle two for
    an even number.

    Equal values are counted first, so a group's values pass through a sorted
    window once, in bounded memory, instead of being gathered.
    """
    counts = values.groupBy(*keys, column).agg(F.count("*").alias("n"))
    order = Window.partitionBy(*keys).orderBy(column)
    totals = values.groupBy(*keys).agg(F.count("*").alias("total"))
    ranked = counts.withColumn("upto", F.sum("n").over(order)).join(totals, keys)
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = [F.min(F.when(F.col("upto") >= rank, F.col(column))) for rank in (low, high)]
    return ranked.groupBy(*keys).agg(((middle[0] + middle[1]) / 2).alias(column))


def place_centres(points: DataFrame) -> DataFrame:
    """The centre of every place (state_key, city_key): the medians `centre_x`
    and `centre_y` of its listings' distinct valid points (id, x, y).  Places
    with a null or empty part have none."""
    known = (F.col("state_key") != "") & (F.col("city_key") != "") & valid_point(F.col("x"), F.col("y"))
    # Adding 0 makes -0.0 and 0.0 one value.
    distinct = points.where(known).select(*PLACE, "id", (F.col("x") + 0.0).alias("centre_x"), (F.col("y") + 0.0).alias("centre_y")).distinct()
    distinct = materialize(distinct)
    return medians(distinct, PLACE, "centre_x").join(medians(distinct, PLACE, "centre_y"), PLACE)


def repaired_coordinates(bronze: DataFrame) -> DataFrame:
    """Every bronze row with the best coordinates known for it, as `longitude`
    and `latitude`, and how they were found, in `status`:

    - kept: valid, and near its place's centre or in a place without one
    - swapped: longitude and latitude were exchanged; exchanged back they are near
    - far: valid but far from the centre; left as it is
    - filled: not valid; the centre stands in
    - missing: not valid and no centre; both null

    Text is read as in cleaning, with a comma accepted as decimal point.
    """
    x, y = (to_double(F.translate(c, ",", ".")) for c in ("longitude", "latitude"))
    rows = bronze.select(
        "id", "transaction_date", "source_file", x.alias("x"), y.alias("y"), place_key("state_province").alias("state_key"), place_key("city").alias("city_key")
    )
    # One row per place; adaptive execution splits a place with many rows.
    placed = rows.join(place_centres(rows), PLACE, "left")
    x, y, cx, cy = (F.col(c) for c in ("x", "y", "centre_x", "centre_y"))

    def near(lon: Column, lat: Column) -> Column:
        return valid_point(lon, lat) & F.coalesce(distance_km(lon, lat, cx, cy) <= NEAR_KM, F.lit(False))

    status = (
        F.when(valid_point(x, y) & (cx.isNull() | near(x, y)), "kept")
        .when(near(y, x), "swapped")
        .when(valid_point(x, y), "far")
        .when(cx.isNotNull(), "filled")
        .otherwise("missing")
    )

    def chosen(own: Column, other: Column, centre: Column) -> Column:
        s = F.col("status")
        return F.when(s.isin("kept", "far"), own).when(s == "swapped", other).when(s == "filled", centre)

    return placed.withColumn("status", status).select(
        "id", "transaction_date", "source_file", chosen(x, y, cx).alias("longitude"), chosen(y, x, cy).alias("latitude"), "status"
    )


def tidy(column: str) -> Column:
    """White space at the ends removed and one space inside; null if empty."""
    text = F.trim(F.regexp_replace(column, r"\s+", " "))
    return F.when(text != "", text)


def merged_counts(silver: DataFrame) -> DataFrame:
    """Venues per day, type and real place: spellings that differ in white
    space are one place, and a state of two characters becomes the longer
    state that most rows of the same city have over all days (of equally
    frequent ones the smallest).

    `merged` says how many (type, state, city) of the input a row joins.
    """
    short = F.length("state") == 2
    rows = silver.select(
        "transaction_date",
        F.lower("brewery_type").alias("type"),
        tidy("state_province").alias("state"),
        tidy("city").alias("town"),
        F.struct("brewery_type", "state_province", "city").alias("original"),
    )
    rows = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    per_state = rows.where((F.length("state") > 2) & F.col("town").isNotNull()).groupBy("town", "state").agg(F.sum("n").alias("n"))
    full = per_state.groupBy("town").agg(F.min(F.struct(-F.col("n"), "state")).getField("state").alias("full_state"))
    joined = rows.join(full, "town", "left").withColumn("state", F.when(short, F.coalesce("full_state", "state")).otherwise(F.col("state")))
    return joined.groupBy("transaction_date", F.col("type").alias("brewery_type"), F.col("state").alias("state_province"), F.col("town").alias("city")).agg(
        F.sum("n").alias("brewery_count"), F.count_distinct("original").alias("merged")
    )
