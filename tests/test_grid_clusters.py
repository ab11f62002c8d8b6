"""Tests that hotspots match brute-force connected components, regardless of how many tiles they span."""

import math
import random

import pytest

from kerbline.operators.grid_clusters import (
    TILE_WIDTHS,
    hotspot_cells,
    with_grid_cell,
    with_nearest_hotspot,
)


def get_grid_cell(latitude, longitude):
    return math.floor(100 * latitude), math.floor(100 * longitude)


def brute_force_hotspots(centroids):
    """Map each hotspot cell to its hotspot's name and cell count, given (latitude, longitude, weight) rows."""
    unvisited = {centroid for centroid in centroids if centroid[2] >= 6}
    hotspots_by_cell = {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other for other in unvisited if math.dist(member[:2], other[:2]) <= 0.02
            }
            unvisited -= neighbours
            component.extend(neighbours)
        if any(weight >= 30 for _, _, weight in component):
            cells = [
                get_grid_cell(latitude, longitude)
                for latitude, longitude, _ in component
            ]
            hotspots_by_cell.update(
                dict.fromkeys(cells, ("{}:{}".format(*min(cells)), len(cells)))
            )
    return hotspots_by_cell


def run_clustering(spark, centroids, **options):
    cells_df = with_grid_cell(
        spark.createDataFrame(
            centroids, "latitude double, longitude double, weight int"
        )
    )
    return hotspot_cells(cells_df, **options)


def collect_by_cell(cells_df):
    return {
        (row.cell_lat, row.cell_lon): (row.hotspot, row.hotspot_cells)
        for row in cells_df.collect()
    }


@pytest.mark.parametrize("tile_widths", [TILE_WIDTHS, (4, 20, 40500)])
def test_random_cells_around_origin_match_brute_force(spark, tile_widths):
    rng = random.Random(3)
    centroids = [
        (
            (row + rng.random()) / 100,
            (column + rng.random()) / 100,
            rng.choice([5, 6, 6, 6, 29, 30]),
        )
        for row in range(-20, 20)
        for column in range(-20, 20)
        if rng.random() < 0.35
    ]
    assert collect_by_cell(
        run_clustering(spark, centroids, tile_widths=tile_widths)
    ) == brute_force_hotspots(centroids)


def test_long_chain_with_single_core_cell_forms_one_hotspot(spark):
    chain = [
        (40.005, -80 + 0.015 * step, 30 if step == 1999 else 6) for step in range(2000)
    ]
    corners = [(90.0, 180.0, 30), (-90.0, -180.0, 30)]
    hotspots_by_cell = collect_by_cell(run_clustering(spark, chain + corners))
    assert set(hotspots_by_cell.values()) == {
        ("4000:-8000", 2000),
        ("9000:18000", 1),
        ("-9000:-18000", 1),
    }


def test_assigns_points_to_nearest_centroid_and_breaks_ties_by_lowest_cell(spark):
    offset = 2**-6
    cells_df = run_clustering(spark, [(0.5 - offset, 0.5, 30), (0.5 + offset, 0.5, 30)])
    points_df = spark.createDataFrame(
        [(0.5, 0.5), (0.501, 0.5), (0.5, 0.52)], "latitude double, longitude double"
    )
    labelled_rows = sorted(with_nearest_hotspot(points_df, cells_df).collect())
    assert labelled_rows == [
        (0.5, 0.5, "48:50"),
        (0.5, 0.52, None),
        (0.501, 0.5, "51:50"),
    ]
