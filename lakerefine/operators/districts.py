"""Districts: areas where listings crowd together, of any shape.

A listing with enough others near it is a core; cores near each other form one
district, and so on, and it takes in the listings near its cores.

Space is cut into cubes so small that all listings of one are near each other.
A cube with enough listings then holds cores only, all of one district, however
crowded it is; only listings of sparse cubes are compared with those around
them.  Cubes are joined through the two listings that face each other.  Where
these are not near, and the cubes are still in different districts, the listings
on their sides towards each other are compared.  Districts are put together from
whole cubes, so that this work grows with the area, not with the listings in it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakerefine.functions.sphere import EARTH_RADIUS_KM, unit_vector
from lakerefine.operators.linking import connected_components
from lakerefine.operators.nearest import CUBE, LEAST_KM, cubes, on_ground
from lakerefine.session import materialize

AXES = ["x", "y", "z"]


def _squares(lengths: Iterable[Column]) -> Column:
    x, y, z = lengths
    return x * x + y * y + z * z


def _apart() -> Column:
    """The squared straight distance of the points (x, y, z) and (x2, y2, z2)."""
    return _squares(F.col(axis) - F.col(f"{axis}2") for axis in AXES)


def _turned(pairs: DataFrame) -> DataFrame:
    """Pairs of cubes seen from the other one, whose columns end in 2 then."""
    rest = [F.col(c).alias(f"{c}2") for c in pairs.columns if c not in ("cube", "cube2")]
    return pairs.select(F.col("cube2").alias("cube"), F.col("cube").alias("cube2"), *rest)


def _second(df: DataFrame, but: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*(F.col(c).alias(c if c in but else f"{c}2") for c in df.columns))


def venue_districts(points: DataFrame, radius: float = 10.0, minimum: int = 3) -> DataFrame:
    """The listings in districts: id, district_id (the smallest id among its
    cores), core, and venues, the number of listings in the district.

    `points` has id, longitude and latitude; an id may have several points, and
    the distance of two ids is the smallest between a point of each.  Ids up to
    `radius` km apart are near; a core has `minimum` ids near it, itself
    included.  Repeated rows count once, rows with a null are left out.
    """
    # Straight through the earth, in earth radii; a metre more or less is no matter.
    reach = 2 * math.sin(min(max(radius, LEAST_KM) / EARTH_RADIUS_KM, math.pi) / 2)
    x, y, z = unit_vector(F.col("longitude"), F.col("latitude"))
    places = points.na.drop().select("id", x.alias("x"), y.alias("y"), z.alias("z")).distinct()
    side = reach * EARTH_RADIUS_KM / math.sqrt(3) * (1 - 1e-9)
    places = materialize(cubes(places, side).select("id", *AXES, F.struct(*CUBE).alias("cube")))

    full = places.groupBy("cube").agg(F.count_distinct("id").alias("n")).where(F.col("n") >= minimum)
    crowded = materialize(places.join(full, "cube", "left_semi").select("id").distinct())
    around = cubes(places.join(crowded, "id", "left_anti").drop("cube"), reach * EARTH_RADIUS_KM, around=1)
    others = _second(cubes(places.drop("cube"), reach * EARTH_RADIUS_KM), but=tuple(CUBE))
    near = around.join(others, CUBE).where(_apart() <= reach**2).groupBy("id", "id2").agg(F.min(_apart()).alias("apart"))
    near = materialize(near)
    cores = materialize(crowded.union(near.groupBy("id").count().where(F.col("count") >= minimum).select("id")))

    members = places.join(cores, "id", "left_semi")
    labels = _joined_cores(materialize(members), reach, side)
    joining = near.join(cores, "id", "left_anti").join(labels.withColumnRenamed("id", "id2"), "id2")
    joining = joining.groupBy("id").agg(F.min_by("label", F.struct("apart", "id2")).alias("label"))
    everyone = materialize(labels.select("id", "label", F.lit(True).alias("core")).union(joining.select("id", "label", F.lit(False))))
    sizes = materialize(everyone.groupBy("label").agg(F.count("*").alias("venues")))
    return everyone.join(sizes, "label").select("id", F.col("label").alias("district_id"), "core", "venues")


def _joined_cores(members: DataFrame, reach: float, side: float) -> DataFrame:
    """(id, label) of all cores; those of one district share the smallest id.

    `side` is that of the cubes, in km."""
    # Of listings at one point, one can stand for all when cubes are compared.
    spots = materialize(members.groupBy("cube", *AXES).agg(F.min("id").alias("id")))
    boxes = spots.groupBy("cube").agg(*(f(axis).alias(f"{name}_{axis}") for axis in AXES for name, f in (("lo", F.min), ("hi", F.max))))
    boxes = materialize(boxes)
    beside = boxes
    for c in CUBE:
        beside = beside.withColumn(c, F.explode(F.sequence(F.col(f"cube.{c}") - 2, F.col(f"cube.{c}") + 2)))
    beside = beside.where(on_ground(side)).select("cube", F.struct(*CUBE).alias("cube2")).where("cube != cube2")
    beside = materialize(beside.join(_second(boxes), "cube2"))

    # How far a spot is from the box around the listings of the other cube.
    to_box = _squares(F.greatest(F.col(f"lo_{a}2") - F.col(a), F.col(a) - F.col(f"hi_{a}2"), F.lit(0.0)) for a in AXES)
    to_centre = _squares(F.col(a) - (F.col(f"lo_{a}2") + F.col(f"hi_{a}2")) / 2 for a in AXES)
    sides = spots.join(beside, "cube").where(to_box <= reach**2)
    facing = sides.groupBy("cube", "cube2").agg(F.min_by(F.struct("id", *AXES), F.struct(to_centre, "id")).alias("spot"))
    facing = materialize(facing.select("cube", "cube2", "spot.*"))
    both = facing.join(_turned(facing), ["cube", "cube2"]).where(_apart() <= reach**2)
    # A listing with points in several cubes joins these.
    spread = members.groupBy("id").agg(F.min("cube").alias("token"), F.max("cube").alias("last")).where("token != last")
    spread = members.join(spread, "id").select("cube", "token")
    links = boxes.select("cube", F.col("cube").alias("token")).union(both.select("cube", "cube2")).union(spread).distinct()
    links = materialize(links.withColumnRenamed("cube", "id"))
    joined = connected_components(links).withColumnRenamed("id", "cube")

    apart = facing.select("cube", "cube2").join(joined, "cube").join(_second(joined), "cube2").where("label < label2")
    apart = materialize(apart.select("cube", "cube2"))
    ours, theirs = (
        spots.join(beside.join(pairs, ["cube", "cube2"], "left_semi"), "cube").where(to_box <= reach**2).select("cube", "cube2", "id", *AXES)
        for pairs in (apart, _turned(apart))
    )
    late = ours.join(_turned(theirs), ["cube", "cube2"]).where(_apart() <= reach**2)
    late = materialize(late.select(F.col("cube").alias("id"), F.col("cube2").alias("token")).distinct())
    if late.limit(1).count():
        joined = connected_components(links.union(late)).withColumnRenamed("id", "cube")

    cores = members.join(joined, "cube").select("id", F.col("label").alias("district")).distinct()
    cores = materialize(cores)
    names = materialize(cores.groupBy("district").agg(F.min("id").alias("label")))
    return cores.join(names, "district").select("id", "label")
