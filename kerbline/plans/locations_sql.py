"""DuckDB SQL equivalents of the street location and geocoding jobs."""

from kerbline.functions.expressions_sql import PARSED_TICKETS, parse_borough_code

_ECCENTRICITY = "sqrt(2 / 298.257222101 - 1 / pow(298.257222101, 2))"


def _flattening_term(latitude: str) -> str:
    return f"pow((1 - e * sin({latitude})) / (1 + e * sin({latitude})), e / 2)"


def _t(latitude: str) -> str:
    return f"(tan(pi() / 4 - {latitude} / 2) / {_flattening_term(latitude)})"


def _m(latitude: str) -> str:
    return f"(cos({latitude}) / sqrt(1 - pow(e * sin({latitude}), 2)))"


# Latitude is computed by fixed-point iteration here; the Spark job uses a series expansion.
STREET_LOCATIONS = rf"""
    WITH keyed AS (SELECT * FROM street_segments WHERE regexp_full_match(street_key, '[1-5]\d{{5}}')),
    edges AS (
        SELECT DISTINCT street_key, least([a.x, a.y], [b.x, b.y]) AS p, greatest([a.x, a.y], [b.x, b.y]) AS q
        FROM (SELECT street_key, unnest(vertices) AS a, unnest(vertices[2:]) AS b FROM keyed)
        WHERE isfinite(a.x) AND isfinite(a.y) AND isfinite(b.x) AND isfinite(b.y) AND a <> b
    ),
    centres AS (
        SELECT street_key,
            weighted_avg((p[1] + q[1]) / 2, list_distance(p, q)) - 984250 AS x,
            weighted_avg((p[2] + q[2]) / 2, list_distance(p, q)) AS y,
            {_ECCENTRICITY} AS e,
            radians(40 + 40 / 60) AS south, radians(41 + 2 / 60) AS north, radians(40 + 10 / 60) AS origin
        FROM edges GROUP BY street_key
    ),
    cone AS (SELECT *, ln({_m("south")} / {_m("north")}) / ln({_t("south")} / {_t("north")}) AS n FROM centres),
    scaled AS (SELECT *, 6378137 / 1200 * 3937 * {_m("south")} / n / pow({_t("south")}, n) AS af FROM cone),
    polar AS (SELECT *, af * pow({_t("origin")}, n) - y AS dy, pow(sqrt(x * x + dy * dy) / af, 1 / n) AS t FROM scaled)
    SELECT {parse_borough_code("street_key[1]", "digit")} AS borough, CAST(street_key[2:] AS BIGINT) AS street_code,
        street_names,
        degrees(atan2(x, dy) / n) - 74 AS longitude,
        degrees(list_reduce(
            repeat([origin], 12), lambda guess, step: pi() / 2 - 2 * atan(t * {_flattening_term("guess")})
        )) AS latitude
    FROM (SELECT street_key, string_agg(DISTINCT street, ', ' ORDER BY street) AS street_names FROM keyed GROUP BY ALL)
    LEFT JOIN polar USING (street_key)
"""

LOCATED_TICKETS = f"""(
    SELECT * FROM {PARSED_TICKETS} JOIN ({STREET_LOCATIONS}) USING (borough, street_code) WHERE latitude IS NOT NULL
)"""

GEOCODED_TICKETS = f"""
    SELECT summons_number, issue_time AS issue_date, borough, street_code, latitude, longitude FROM {LOCATED_TICKETS}
"""

LINES_WITH_REPEATED_NAMES = """
    SELECT street, street_key, CAST(coalesce(len(vertices), 0) AS INT) AS vertex_count,
        count(*) OVER (PARTITION BY street) AS name_rows
    FROM (SELECT DISTINCT street, street_key, vertices FROM street_segments)
    QUALIFY name_rows >= 2
"""
