"""Nearest neighbours on the sphere, found over a grid that widens.

Space is cut into cubes.  A point looks into its own cube and the 26 around
it, which hold everything within one cube's side; once that gives enough
neighbours at such distances, they are certain.  The rest look again with
cubes four times as wide, until cubes hold the whole earth.  The first cubes
are as fine as the most crowded of them needs.

Points at one place are all equally near to others, so a few of them stand
for the place as neighbours, however many listings share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakerefine.functions.sphere import EARTH_RADIUS_KM, distance_km, unit_vector
from lakerefine.session import materialize

#: Side of the widest cubes, in km: no two points are further apart.
WHOLE_EARTH = 2 * EARTH_RADIUS_KM + 1
#: How much wider cubes get, and how many points a cube may hold at first.
WIDER, CROWD = 4, 500
#: Distances under a metre are given as 0.
LEAST_KM = 0.001


def latest_points(listings: DataFrame) -> DataFrame:
    """(id, longitude, latitude): the distinct points of each listing's rows on
    the latest day it has any; rows without an id are left out."""
    points = listings.where("id is not null").select("id", "transaction_date", "longitude", "latitude").distinct()
    latest = Window.partitionBy("id")
    return points.withColumn("last", F.max("transaction_date").over(latest)).where("transaction_date = last").select("id", "longitude", "latitude")


def cubes(points: DataFrame, side: float, around: int = 0) -> DataFrame:
    """`points` with the cube they lie in, or one row for each cube around it
    that can hold points."""
    for axis in ("x", "y", "z"):
        own = F.floor(F.col(axis) * EARTH_RADIUS_KM / side)
        points = points.withColumn(f"cube_{axis}", F.explode(F.sequence(own - around, own + around)) if around else own)
    return points.where(on_ground(side)) if around else points


def on_ground(side: float) -> Column:
    """Whether the cube (cube_x, cube_y, cube_z) holds a part of the earth's
    surface, where all points lie; most cubes around a point do not."""
    # In sides: squared distances of the nearest and farthest corner are those of
    # the centre, less and more the sum of its coordinates, and 3/4.
    centre = [F.col(c) + 0.5 for c in CUBE]
    surface = (EARTH_RADIUS_KM / side) ** 2
    return F.abs(sum(c * c for c in centre) + 0.75 - surface) <= sum(F.abs(c) for c in centre) + surface * 1e-9


CUBE = ["cube_x", "cube_y", "cube_z"]


def _first_side(points: DataFrame, widest: float) -> float:
    """The side of the first cubes: as wide as leaves none crowded, but no
    finer than the distance that counts as none."""
    side = widest
    while side > LEAST_KM:
        fullest = cubes(points, side).groupBy(*CUBE).count().agg(F.max("count")).first()[0]
        if fullest is None or fullest <= CROWD:
            break
        side /= WIDER
    return side


def nearest_neighbours(points: DataFrame, k: int = 5) -> DataFrame:
    """The `k` nearest other ids of every id in `points` (id, longitude,
    latitude), all of them where there are fewer: id, rank, neighbour_id and
    distance_km, ascending.

    The distance of two ids is the smallest between a point of one and a point
    of the other.  Repeated rows count once, rows with a null are left out.
    """
    x, y, z = unit_vector(F.col("longitude"), F.col("latitude"))
    places = points.na.drop().select("id", "longitude", "latitude").distinct().withColumns({"x": x, "y": y, "z": z})
    places = materialize(places)
    # Of the ids at one place, k + 1 are enough to give each id there, and anywhere, k others.
    share = Window.partitionBy("longitude", "latitude").orderBy("id")
    others = materialize(places.withColumn("_n", F.row_number().over(share)).where(F.col("_n") <= k + 1).drop("_n"))
    side, found, open_ = _first_side(others, WHOLE_EARTH / WIDER**6), [], places
    by_distance = Window.partitionBy("id").orderBy("distance_km", "neighbour_id")
    while True:
        near = cubes(others, side).select(*CUBE, F.col("id").alias("neighbour_id"), F.col("longitude").alias("lon"), F.col("latitude").alias("lat"))
        pairs = cubes(open_, side, around=1).join(near, CUBE).where("id != neighbour_id")
        km = distance_km(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat"))
        best = pairs.groupBy("id", "neighbour_id").agg(F.min(km).alias("distance_km"))
        ranked = best.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
        if side >= WHOLE_EARTH:
            found.append(ranked)
            break
        # Along the ground the way is no shorter than through the cube.
        ranked = materialize(ranked)
        certain = ranked.where((F.col("rank") == k) & (F.col("distance_km") <= side)).select("id")
        found.append(ranked.join(certain, "id", "left_semi"))
        open_ = materialize(open_.join(certain, "id", "left_anti"))
        if not open_.limit(1).count():
            break
        side = min(side * WIDER, WHOLE_EARTH)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    km = F.when(F.col("distance_km") < LEAST_KM, 0.0).otherwise(F.col("distance_km"))
    return result.select("id", "rank", "neighbour_id", km.alias("distance_km"))
