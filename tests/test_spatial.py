"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math
import random

import pytest

from tests.compare import collect_sorted
from wattshed.operators import spatial
from wattshed.operators.lookups import lookup
from wattshed.operators.spatial import EARTH_RADIUS_M, nearest_neighbours


def metres_between(point_a: tuple[float, float], point_b: tuple[float, float]) -> int:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*point_a, *point_b))
    haversine = math.sin((lat_b - lat_a) / 2) ** 2
    haversine += math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return math.floor(
        2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(haversine))) + 0.5
    )


@pytest.mark.parametrize(("count", "within_m"), [(3, 5000), (1, 40), (5, 3_000_000)])
def test_nearest_neighbours_match_brute_force(spark, count, within_m):
    rng = random.Random(count)
    points = [(38.7, -9.1)] * 40 + [
        (90.0, 0.0),
        (90.0, 120.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (-45.0, 60.0),
    ]
    for centre_lat, centre_lon in [(38.7, -9.1), (0.0, 180.0), (89.99, 0.0)]:
        for stddev in (1e-6, 2e-6, 3e-6, 1e-5, 1e-3, 3e-2, 0.3):
            for _ in range(35):
                lat = rng.gauss(centre_lat, stddev)
                lon = rng.gauss(centre_lon, stddev)
                points.append((min(lat, 90.0), (lon + 180) % 360 - 180))
    rng.shuffle(points)
    expected = []
    for point_id, point in enumerate(points):
        nearest = sorted(
            (metres_between(point, other), n)
            for n, other in enumerate(points)
            if n != point_id
        )[:count]
        expected += [
            (point_id, rank, n, metres)
            for rank, (metres, n) in enumerate(nearest, 1)
            if metres <= within_m
        ]
    rows = [(n, *point) for n, point in enumerate(points)]
    df = spark.createDataFrame(rows, "id INT, latitude DOUBLE, longitude DOUBLE")
    assert collect_sorted(nearest_neighbours(df, count, within_m)) == expected


def test_dense_points_avoid_quadratic_join_size(spark, monkeypatch):
    joins = []
    monkeypatch.setattr(
        spatial, "lookup", lambda *args: joins.append(lookup(*args)) or joins[-1]
    )
    dense_df = spark.range(8000).selectExpr(
        "id", "38.7 + rand(1) * 1e-5 AS latitude", "rand(2) * 1e-5 - 9.1 AS longitude"
    )
    assert (
        nearest_neighbours(dense_df, 3, 5000).where("distance_m = 0").count()
        == 3 * 8000
    )
    assert max(join.count() for join in joins) < 100 * 8000
