"""DuckDB SQL equivalents of the clustering consumers, computing the decayed weight of each point individually."""

from kerbline.plans.hotspots_sql import GRID_CELL, distance, hotspot_cells
from kerbline.streaming.messages_sql import DECODED_MESSAGES

_POINTS = f"(SELECT message_id, issue_date, latitude, longitude FROM ({DECODED_MESSAGES}) WHERE latitude IS NOT NULL)"

MICRO_CLUSTERS = f"""
    SELECT cell_lat, cell_lon, count(*) AS points, sum(fading) AS weight,
        weighted_avg(latitude, fading) AS latitude, weighted_avg(longitude, fading) AS longitude,
        weight >= 30 AS is_core
    FROM (
        SELECT *, {GRID_CELL}, pow(2, -0.001 * date_diff('day', issue_date, max(issue_date) OVER ())) AS fading
        FROM {_POINTS}
    )
    GROUP BY cell_lat, cell_lon HAVING weight >= 6
"""

_HOTSPOT_CELLS = hotspot_cells(f"SELECT 0 AS part, * FROM ({MICRO_CLUSTERS})")

HOTSPOT_CELLS = (
    f"SELECT cell_lat, cell_lon, weight, hotspot, hotspot_cells FROM {_HOTSPOT_CELLS}"
)

LATEST_POINTS_WITH_HOTSPOTS = f"""
    SELECT point.*, first(hotspot ORDER BY {distance("point", "centre")}, cell_lat, cell_lon) AS hotspot
    FROM (SELECT * FROM {_POINTS} ORDER BY issue_date DESC, message_id DESC LIMIT 100000) AS point
    LEFT JOIN {_HOTSPOT_CELLS} AS centre ON {distance("point", "centre")} <= 0.02
    GROUP BY ALL
"""
