"""Hotspot detection in DuckDB SQL, using a self-join of grid cells and the transitive closure of neighboring pairs."""

from kerbline.plans.locations_sql import LOCATED_TICKETS

GRID_CELL = "CAST(floor(100 * latitude) AS INT) AS cell_lat, CAST(floor(100 * longitude) AS INT) AS cell_lon"


def distance(left_alias: str, right_alias: str) -> str:
    """Return SQL for the Euclidean distance in degrees between the coordinates of two rows."""
    return f"sqrt(pow({left_alias}.latitude - {right_alias}.latitude, 2) + pow({left_alias}.longitude - {right_alias}.longitude, 2))"


def hotspot_cells(cells_query: str) -> str:
    """Return a subquery of the cells that belong to a hotspot within their ``part``, with the hotspot's ID and size."""
    return f"""(
        WITH RECURSIVE kept AS MATERIALIZED (SELECT *, [cell_lat, cell_lon] AS cell FROM ({cells_query}) WHERE weight >= 6),
        links AS MATERIALIZED (
            SELECT part, a.cell, b.cell AS other FROM kept AS a JOIN kept AS b USING (part)
            WHERE {distance("a", "b")} <= 0.02
        ),
        reached AS (
            SELECT part, cell AS origin, cell FROM kept
            UNION
            SELECT part, origin, other FROM reached JOIN links USING (part, cell)
        )
        SELECT * FROM kept JOIN (
            SELECT part, origin AS cell, array_to_string(min(reached.cell), ':') AS hotspot, count(*) AS hotspot_cells
            FROM reached JOIN kept USING (part, cell)
            GROUP BY part, origin HAVING max(weight) >= 30
        ) USING (part, cell)
    )"""


_YEARLY_CELLS = f"""
    SELECT data_year AS part, cell_lat, cell_lon, count(*) AS weight,
        avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM (SELECT *, {GRID_CELL} FROM {LOCATED_TICKETS}) WHERE data_year IS NOT NULL GROUP BY ALL
"""

HOTSPOTS_BY_YEAR = f"""
    SELECT part AS data_year, hotspot, count(*) AS cells, CAST(sum(weight) AS BIGINT) AS tickets,
        weighted_avg(latitude, weight) AS latitude, weighted_avg(longitude, weight) AS longitude
    FROM {hotspot_cells(_YEARLY_CELLS)} GROUP BY ALL
"""
