"""Tests comparing the spatial grid index with brute force, on both densely clustered and globally scattered sites."""

import numpy as np
import pytest

from latewatch.operators import spatial
from latewatch.operators.spatial import SiteGrid, Tolerance
from latewatch.session import create_local_dataframe
from tests.helpers import haversine_km, setting


def generate_points(seed: int, points_per_cluster: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    clusters = [
        ((-23.5, -46.6), 0.01),
        ((-23, -46), 1.0),
        ((0, 180), 0.5),
        ((89.9, 0), (0.05, 120)),
        ((0, 0), (40, 90)),
    ]
    return np.vstack(
        [
            rng.normal(centre, stddev, (points_per_cluster, 2))
            for centre, stddev in clusters
        ]
    )


SITES = generate_points(1, 150)
POINTS = np.vstack([generate_points(2, 80), SITES[::50], [[-90, 0], [23.5, 133.4]]])
WEIGHTS = np.arange(len(SITES)) % 3 + 1
DISTANCES = haversine_km(POINTS[:, :1], POINTS[:, 1:], SITES[:, 0], SITES[:, 1])


def build_site_grid(spark, sites: list[tuple]) -> SiteGrid:
    return SiteGrid.build(
        create_local_dataframe(
            spark, sites, "id int, lat double, lng double, n bigint"
        ),
        weight="n",
    )


def align_to_points(df) -> list:
    rows_by_point = {(row.lat, row.lng): row for row in df.collect()}
    return [rows_by_point.get(tuple(point)) for point in POINTS]


@pytest.fixture(scope="module")
def grid(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(spatial, "CELL_SITES", 16)
        site_grid = build_site_grid(
            spark,
            [
                (index, *site, int(WEIGHTS[index]))
                for index, site in enumerate(SITES.tolist())
            ],
        )
    assert len(site_grid.levels) >= 4
    return site_grid


@pytest.fixture
def points(spark):
    return create_local_dataframe(spark, POINTS.tolist(), "lat double, lng double")


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_nearest_matches_brute_force(spark, grid, points, broadcast_limit):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        actual = align_to_points(grid.nearest(points))
    assert [row.site.id for row in actual] == DISTANCES.argmin(axis=1).tolist()
    assert [row.distance_km for row in actual] == pytest.approx(
        DISTANCES.min(axis=1), abs=1e-8
    )


@pytest.mark.parametrize("tolerance", [Tolerance(1.05, 1), Tolerance(3, 500)])
def test_approximate_nearest_stays_within_tolerance(grid, points, tolerance):
    actual = align_to_points(grid.nearest(points, tolerance))
    matched_distances = DISTANCES[
        np.arange(len(POINTS)), [row.site.id for row in actual]
    ]
    assert [row.distance_km for row in actual] == pytest.approx(
        matched_distances, abs=1e-8
    )
    assert (
        matched_distances
        <= tolerance.factor * DISTANCES.min(axis=1) + tolerance.extra_km
    ).all()


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_count_within_matches_brute_force(spark, grid, points, broadcast_limit):
    radii = [0, 1, 150, 25_000]
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        actual = align_to_points(grid.count_within(points, radii))
    assert [row.within for row in actual] == np.column_stack(
        [(DISTANCES <= km) @ WEIGHTS for km in radii]
    ).tolist()


def test_nearest_breaks_ties_by_smallest_id(spark):
    site_grid = build_site_grid(
        spark, [(2, 0.0, 30.0, 1), (1, 0.0, -30.0, 1), (0, 0.0, 31.0, 1)]
    )
    assert (
        site_grid.nearest(
            create_local_dataframe(spark, [(0.0, 0.0)], "lat double, lng double")
        )
        .first()
        .site.id
        == 1
    )


def test_nearest_on_empty_grid_returns_no_rows(spark, points):
    assert build_site_grid(spark, []).nearest(points).isEmpty()
