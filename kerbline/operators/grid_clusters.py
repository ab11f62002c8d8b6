"""Density-based clustering of points on a 0.01-degree grid.

Points are aggregated into cells, so downstream cost scales with the area covered rather than the point count. The
grid follows D-Stream (Chen and Tu, KDD 2007), and the two weight thresholds follow DenStream (Cao et al., SDM
2006). ``by`` lists grouping columns, such as a year; each group is clustered independently.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    sequence,
    sqrt,
    struct,
    transform,
)

from kerbline.operators.joins import lookup_join
from kerbline.sources.folders import checkpoint_rows, settle_measured

CELL_COLUMNS = ["cell_lat", "cell_lon"]
CELLS_PER_DEGREE = 100

# Minimum weights for a cell to be clustered, and to be a core cell that makes its cluster a hotspot.
MIN_CELL_WEIGHT = 6
MIN_CORE_WEIGHT = 30

# Maximum distance in degrees between the centers of connected cells, and from a point to its assigned cell center.
NEIGHBOR_RADIUS = 0.02

# Widths, in cells, of the nested tiles used to merge connected cells. The last one covers the globe.
TILE_WIDTHS = (500, 4500, 40500)

# A cell id encodes the row, counted from the South Pole, and the column, counted from the antimeridian.
_LAT_INDEX_OFFSET = 90 * CELLS_PER_DEGREE
_LON_INDEX_OFFSET = 180 * CELLS_PER_DEGREE
_CELL_ID_STRIDE = 100_000


def with_grid_cell(points_df: DataFrame) -> DataFrame:
    """Add the grid cell indices for each row's ``latitude`` and ``longitude``."""
    return points_df.withColumns(
        {
            "cell_lat": _grid_index(col("latitude")),
            "cell_lon": _grid_index(col("longitude")),
        }
    )


def hotspot_cells(
    cells_df: DataFrame,
    by: Sequence[str] = (),
    tile_widths: Sequence[int] = TILE_WIDTHS,
) -> DataFrame:
    """Return the cells that belong to a hotspot, adding its id as ``hotspot`` and its cell count as ``hotspot_cells``.

    Each input cell needs a ``weight`` and the ``latitude`` and ``longitude`` of its center. A hotspot is a connected
    component that contains a core cell. It is named after the cell with the lowest id, for example ``4075:-7399``.
    """
    cell_id_sql = f"(cell_lat + {_LAT_INDEX_OFFSET}L) * {_CELL_ID_STRIDE} + cell_lon + {_LON_INDEX_OFFSET}"
    dense_cells_df = checkpoint_rows(
        cells_df.filter(col("weight") >= MIN_CELL_WEIGHT).withColumn(
            "_cell", expr(cell_id_sql)
        )
    )
    clustered_df = dense_cells_df.join(
        _find_connected_components(_build_edges(dense_cells_df, by), by, tile_widths),
        [*by, "_cell"],
    )

    cluster_window = Window.partitionBy(*by, "_least")
    lat_index_sql = f"_least div {_CELL_ID_STRIDE} - {_LAT_INDEX_OFFSET}"
    lon_index_sql = f"_least % {_CELL_ID_STRIDE} - {_LON_INDEX_OFFSET}"
    labeled_df = clustered_df.select(
        *cells_df.columns,
        expr(
            f"concat_ws(':', string({lat_index_sql}), string({lon_index_sql})) AS hotspot"
        ),
        count("*").over(cluster_window).alias("hotspot_cells"),
        F.max("weight").over(cluster_window).alias("_heaviest"),
    )
    return labeled_df.filter(col("_heaviest") >= MIN_CORE_WEIGHT).drop("_heaviest")


def with_nearest_hotspot(
    points_df: DataFrame, cells_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``hotspot`` of the nearest `hotspot_cells` row within `NEIGHBOR_RADIUS`, or null for noise points.

    The few candidate centers are collected once per grid cell, so the points do not need to be shuffled.
    """
    center = struct("latitude", "longitude", *CELL_COLUMNS, "hotspot").alias("_centre")
    neighbors_df = _explode_to_neighbor_cells(
        cells_df.select(*by, "latitude", "longitude", center)
    )
    candidates_df = neighbors_df.groupBy(*by, *CELL_COLUMNS).agg(
        collect_list("_centre").alias("_centres")
    )

    def to_sort_key(candidate: Column) -> Column:
        return struct(
            _distance_to(candidate).alias("distance"),
            *(candidate[name] for name in (*CELL_COLUMNS, "hotspot")),
        )

    joined_df = lookup_join(
        with_grid_cell(points_df), candidates_df, [*by, *CELL_COLUMNS], "left"
    )
    nearest_df = joined_df.withColumn(
        "_nearest", array_min(transform("_centres", to_sort_key))
    )
    return nearest_df.selectExpr(
        *points_df.columns,
        f"if(_nearest.distance <= {NEIGHBOR_RADIUS}D, _nearest.hotspot, NULL) AS hotspot",
    )


def _grid_index(degrees: Column) -> Column:
    return floor(degrees * CELLS_PER_DEGREE).cast("int")


def _distance_to(other: Column) -> Column:
    delta_lat = col("latitude") - other["latitude"]
    delta_lon = col("longitude") - other["longitude"]
    return sqrt(delta_lat * delta_lat + delta_lon * delta_lon)


def _explode_to_neighbor_cells(centers_df: DataFrame) -> DataFrame:
    """Replicate each row to every grid cell that could contain a point within `NEIGHBOR_RADIUS` of it."""
    margin = NEIGHBOR_RADIUS + 1e-9
    for cell_column, degrees in zip(
        CELL_COLUMNS, (col("latitude"), col("longitude")), strict=True
    ):
        centers_df = centers_df.withColumn(
            cell_column,
            explode(
                sequence(_grid_index(degrees - margin), _grid_index(degrees + margin))
            ),
        )
    return centers_df


def _build_edges(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one edge (``_cell``, ``_other``) per pair of neighboring cells, including a self-loop for every cell."""
    center = struct("_cell", "latitude", "longitude").alias("_to")
    other = col("_to")
    neighbors_df = _explode_to_neighbor_cells(cells_df.drop(*CELL_COLUMNS)).select(
        *by, *CELL_COLUMNS, center
    )
    candidates_df = cells_df.hint("shuffle_hash").join(
        neighbors_df, [*by, *CELL_COLUMNS]
    )
    pairs_df = candidates_df.filter(
        (other["_cell"] <= col("_cell")) & (_distance_to(other) <= NEIGHBOR_RADIUS)
    )
    return pairs_df.select(*by, "_cell", other["_cell"].alias("_other"))


def _find_connected_components(
    edges_df: DataFrame, by: Sequence[str], tile_widths: Sequence[int]
) -> DataFrame:
    """Label each ``_cell`` with ``_least``, the lowest cell id in its component. Every cell must have a self-loop.

    Components are computed per tile. Edges that cross a tile boundary become edges between the components on either
    side and are resolved at the next tile width. The grid therefore bounds the data per task, and the number of
    iterations does not depend on the graph's diameter.
    """
    width, *remaining_widths = tile_widths
    crosses_tile_sql = (
        f"{_tile_key_sql('_cell', width)} != {_tile_key_sql('_other', width)}"
    )
    edges_df, (cross_edge_count,) = settle_measured(
        edges_df, f"count_if({crosses_tile_sql})"
    )
    components_df = _merge_within_tiles(
        edges_df.filter(f"NOT {crosses_tile_sql}"), by, width
    )
    if not cross_edge_count:
        return components_df

    components_df = checkpoint_rows(components_df)
    cross_edges_df = edges_df.filter(crosses_tile_sql)
    for endpoint in ("_cell", "_other"):
        renamed_df = components_df.withColumnRenamed("_cell", endpoint)
        cross_edges_df = (
            cross_edges_df.join(renamed_df, [*by, endpoint])
            .drop(endpoint)
            .withColumnRenamed("_least", endpoint)
        )
    add_self_loops_sql = (
        "stack(3, _cell, _other, _cell, _cell, _other, _other) AS (_cell, _other)"
    )
    cross_edges_df = cross_edges_df.selectExpr(*by, add_self_loops_sql).distinct()
    merged_df = _find_connected_components(cross_edges_df, by, remaining_widths).toDF(
        *by, "_least", "_merged"
    )
    component_id = coalesce("_merged", "_least").alias("_least")
    return components_df.join(merged_df, [*by, "_least"], "left").select(
        *by, "_cell", component_id
    )


def _tile_key_sql(cell_column: str, width: int) -> str:
    return f"array({cell_column} div {_CELL_ID_STRIDE * width}, {cell_column} % {_CELL_ID_STRIDE} div {width})"


def _merge_within_tiles(
    edges_df: DataFrame, by: Sequence[str], width: int
) -> DataFrame:
    def union_find(tile: pa.Table) -> pa.Table:
        cells, endpoints = np.unique(
            np.concatenate([tile["_cell"], tile["_other"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(cells))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        group_keys = {name: pa.repeat(tile[name][0], len(cells)) for name in by}
        return pa.table({**group_keys, "_cell": cells, "_least": cells[parent]})

    schema = edges_df.select(*by, "_cell", col("_other").alias("_least")).schema
    tiled_df = edges_df.withColumn("_tile", expr(_tile_key_sql("_cell", width)))
    return tiled_df.groupBy(*by, "_tile").applyInArrow(union_find, schema)
