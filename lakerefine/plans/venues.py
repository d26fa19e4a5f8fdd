"""Queries about real venues and places, for lists and market analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakerefine.operators import districts
from lakerefine.operators import places as PL
from lakerefine.operators import refine as R
from lakerefine.operators.nearest import latest_points, nearest_neighbours
from lakerefine.plans.cleaning import bronze
from lakerefine.plans.publishing import published_silver


def nearest_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other listings of every listing and their distance."""
    return nearest_neighbours(latest_points(R.valid_listing_filter(bronze(spark, data_dir))))


def venue_districts(spark: SparkSession, data_dir: str, radius: float = 10.0, minimum: int = 3) -> DataFrame:
    """The areas where venues crowd together, and the venues in each."""
    return districts.venue_districts(latest_points(R.valid_listing_filter(bronze(spark, data_dir))), radius, minimum)


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row with its coordinates, repaired where the city allows."""
    return PL.repaired_coordinates(bronze(spark, data_dir))


def merged_place_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published listings per day, type and real place."""
    return PL.merged_counts(published_silver(spark, data_dir))
