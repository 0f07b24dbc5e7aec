"""Geospatial aggregation within a great-circle radius."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
)

from motorledger.operators.joins import lookup

EARTH_RADIUS_KM = 6371.0
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometres between two points given in degrees."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def sum_within_radius(
    points: DataFrame, measures: Sequence[str], radius_km: float
) -> DataFrame:
    """Add ``nearby_<measure>``: the sum over all points within the radius, including the point itself.

    Points with the same ``latitude`` and ``longitude`` are aggregated first. Each location is then
    compared only with those in the same or adjacent cells of a 3D Cartesian grid, which has no
    discontinuity at the poles or the antimeridian. A chord is never longer than its arc, so no
    neighbour is missed.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    axes = {
        "_x": cos(latitude) * cos(longitude),
        "_y": cos(latitude) * sin(longitude),
        "_z": sin(latitude),
    }
    grid_cell = {
        name: floor(axis * (EARTH_RADIUS_KM / radius_km)) for name, axis in axes.items()
    }
    locations = points.groupBy(*_COORDINATE_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    locations = locations.withColumns(grid_cell)

    search_cells = locations.drop(*measures)
    for name in grid_cell:
        adjacent = sequence(col(name) - 1, col(name) + 1)
        search_cells = search_cells.withColumn(name, explode(adjacent))
    distance = great_circle_km(
        *map(col, [*_COORDINATE_COLUMNS, "latitude_other", "longitude_other"])
    )
    nearby_sums = (
        lookup(search_cells, locations, list(grid_cell), "inner", suffix="_other")
        .where(distance <= radius_km)
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(*[F.sum(name).alias(f"nearby_{name}") for name in measures])
    )
    return lookup(points, nearby_sums, _COORDINATE_COLUMNS)
