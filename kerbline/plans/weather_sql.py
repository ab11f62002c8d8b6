"""DuckDB SQL equivalents of the weather jobs."""

from kerbline.functions.expressions_sql import parse_borough_code, nan_to_null
from kerbline.schemas import SPARSE_WEATHER_MEASURES, WEATHER_MEASURES

_OBSERVATIONS = f"""(
    SELECT * FROM (
        SELECT {parse_borough_code("borough", "slug")} AS borough, observed_at,
            {", ".join(f"{nan_to_null(name)} AS {name}" for name in WEATHER_MEASURES)}
        FROM weather_hours
    ) WHERE borough IS NOT NULL
)"""

HOURLY_WEATHER = f"""
    SELECT borough, CAST(observed_at AS DATE) AS weather_date, CAST(hour(observed_at) AS INT) AS weather_hour,
        {", ".join(WEATHER_MEASURES)}
    FROM {_OBSERVATIONS}
"""

WEATHER_IN_LOCAL_HOURS = f"""
    SELECT borough, observed_at, CAST(local AS DATE) AS local_date, CAST(hour(local) AS INT) AS local_hour, temp_c, prcp
    FROM (SELECT *, timezone('America/New_York', timezone('UTC', observed_at)) AS local FROM {_OBSERVATIONS})
"""

SPARSE_MEASURE_COUNTS = " UNION ALL ".join(f"""
    SELECT '{name}' AS measure_name, {nan_to_null(name)} + 0.0 AS reading, count(*) AS row_count
    FROM weather_hours GROUP BY ALL
    """ for name in SPARSE_WEATHER_MEASURES)
