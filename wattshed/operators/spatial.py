"""Exact k-nearest-neighbour search on a sphere, avoiding all-pairs comparisons in dense areas.

Points are indexed in Earth-centred 3D grids at several resolutions, so the poles and the antimeridian
need no special handling. Each point searches the finest grid in which its own cell has enough
neighbours, from sub-metre cells in dense clusters to the full search range in sparse areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.operators.lookups import lookup
from wattshed.operators.versions import first_per_key, top_per_key
from wattshed.session import materialize

EARTH_RADIUS_M = 6_371_000

_SITE = ["latitude", "longitude"]
_AXES = ("x", "y", "z")
_CELL = ["width", *(f"cell_{axis}" for axis in _AXES)]
# Any two points in a cell of this width are less than 0.5 m apart, so their distance rounds to zero.
_FINEST_CELL_M = 0.25
_CELL_RATIO = 4
# Distances are rounded to whole metres, so a point up to 1 m farther away can still win the tie-break.
_TIE_MARGIN_M = 1.01


def great_circle_m(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_half_dlat = F.sin(F.radians(other_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other_longitude - longitude) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(latitude))
        * F.cos(F.radians(other_latitude))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(haversine), F.lit(1.0)))


def _assign_grid_cells(points: DataFrame, max_radius_m: float) -> DataFrame:
    """Return one row per point and grid resolution, with Cartesian coordinates in metres and cell indices."""
    widths = [_FINEST_CELL_M]
    while widths[-1] < max_radius_m:
        widths.append(widths[-1] * _CELL_RATIO)
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    positions = points.select(
        "*",
        (EARTH_RADIUS_M * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS_M * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_M * F.sin(latitude)).alias("z"),
    ).withColumn("width", F.explode(F.lit(widths)))
    return positions.withColumns(
        {f"cell_{axis}": F.floor(F.col(axis) / F.col("width")) for axis in _AXES}
    )


def _compute_search_areas(gridded: DataFrame, k: int, max_radius_m: float) -> DataFrame:
    """Return the cells to search for each site and a ``radius`` that covers its `k` nearest points.

    The radius extends to the farthest corner of the bounding box of the points in the site's cell. At the
    finest resolution only that cell is searched, as `_dense_cell_candidates` assigns all candidates to it.
    """
    cell_bounds = gridded.groupBy(*_CELL).agg(
        F.count("*").alias("members"),
        *(F.min(axis).alias(f"low_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in _AXES),
    )
    is_dense = F.col("members") >= k
    eligible = lookup(
        gridded,
        cell_bounds.where(is_dense | (F.col("width") >= max_radius_m)),
        _CELL,
        "inner",
    )
    offsets = [
        F.greatest(F.col(a) - F.col(f"low_{a}"), F.col(f"high_{a}") - F.col(a))
        for a in _AXES
    ]
    chord = F.sqrt(sum(offset * offset for offset in offsets))
    arc = 2 * EARTH_RADIUS_M * F.asin(F.least(chord / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    radius = F.least(F.when(is_dense, arc + _TIE_MARGIN_M), F.lit(max_radius_m))
    search_areas = first_per_key(
        eligible.select(*_SITE, *_AXES, "width", radius.alias("radius")),
        _SITE,
        ["width"],
    )
    extent = F.when(F.col("width") > _FINEST_CELL_M, F.col("radius")).otherwise(0)
    for axis in _AXES:
        low, high = (
            F.floor((F.col(axis) + sign * extent) / F.col("width")) for sign in (-1, 1)
        )
        search_areas = search_areas.withColumn(
            f"cell_{axis}", F.explode(F.sequence(low, high))
        )
    return search_areas.drop(*_AXES)


def _dense_cell_candidates(gridded: DataFrame, k: int) -> DataFrame:
    """Return the neighbour candidates for each finest-resolution cell with at least `k` points.

    The cell's `k` lowest ids are at distance 0 from all its points, so only lower ids within 0.5 m can outrank them.
    """
    finest = gridded.where(F.col("width") == _FINEST_CELL_M)
    id_cutoffs = top_per_key(finest, _CELL, ["id"], k).where(F.col("place") == k)
    nearby_cells = id_cutoffs.select(
        *_CELL, F.struct(*_CELL).alias("home"), F.col("id").alias("highest_id")
    )
    for axis in _CELL[1:]:
        nearby_cells = nearby_cells.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2))
        )
    return (
        lookup(finest, nearby_cells, _CELL, "inner")
        .where("id <= highest_id")
        .select("home.*", "id", *_SITE)
    )


def nearest_neighbours(points: DataFrame, count: int, max_distance_m: int) -> DataFrame:
    """Find the `count` nearest neighbours within range of each point (``id``, ``latitude``, ``longitude``).

    Returns ``id``, ``place`` (1-based rank), ``neighbour_id`` and ``distance_m`` in whole metres. Ties are
    broken by lowest id. Points with identical coordinates form a *site* and share one search. Only the
    lowest ``count + 1`` ids of a site are candidates, since the rest always lose the tie-break.
    """
    k = count + 1
    max_radius_m = max_distance_m + _TIE_MARGIN_M
    eligible = materialize(
        top_per_key(points, _SITE, ["id"], k).select("id", *_SITE), "sites"
    )
    gridded = _assign_grid_cells(eligible, max_radius_m)
    coarse = gridded.where(F.col("width") > _FINEST_CELL_M).select(*_CELL, "id", *_SITE)
    grid_index = coarse.unionByName(_dense_cell_candidates(gridded, k))
    candidates = grid_index.select(
        *_CELL, F.col("id").alias("neighbour_id"), F.struct(*_SITE).alias("other")
    )
    distance = great_circle_m(
        *map(F.col, (*_SITE, "other.latitude", "other.longitude"))
    )
    matches = (
        lookup(
            _compute_search_areas(gridded, k, max_radius_m), candidates, _CELL, "inner"
        )
        .where(distance <= F.col("radius"))
        .select(*_SITE, "neighbour_id", F.floor(distance + 0.5).alias("distance_m"))
        .where(F.col("distance_m") <= max_distance_m)
    )
    nearest_first = ["distance_m", "neighbour_id"]
    site_neighbours = top_per_key(matches, _SITE, nearest_first, k).drop("place")
    neighbours = lookup(points, site_neighbours, _SITE, "inner").where(
        F.col("id") != F.col("neighbour_id")
    )
    return top_per_key(neighbours, ["id"], nearest_first, count).select(
        "id", "place", "neighbour_id", "distance_m"
    )
