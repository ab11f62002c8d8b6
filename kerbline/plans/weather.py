"""Hourly weather observations, keyed by borough, date and hour for joining to tickets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, count, hour, isnotnull, lit

from kerbline.codes import CITY_TIME_ZONE
from kerbline.functions.boroughs import parse_borough_code
from kerbline.functions.parsing import nan_to_null
from kerbline.schemas import SPARSE_WEATHER_MEASURES, WEATHER_MEASURES
from kerbline.sources.sinks import store
from kerbline.sources.tables import read_source

HOURLY_WEATHER = "hourly_weather"


def hourly_weather(
    spark: SparkSession, data_dir: str, zone: str | None = None
) -> DataFrame:
    """Return observations by ``borough``, ``weather_date`` and ``weather_hour``, in ``zone`` or the source's UTC."""
    observed_at = _to_local_time(zone) if zone else col("observed_at")
    return _read_observations(spark, data_dir).select(
        "borough",
        observed_at.cast("date").alias("weather_date"),
        hour(observed_at).alias("weather_hour"),
        *WEATHER_MEASURES,
    )


def build_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    zone: str | None = None
) -> DataFrame:
    """Write the hourly observations for all boroughs to one table, excluding the sparse measures."""
    return store(hourly_weather(spark, data_dir, zone), out_dir, HOURLY_WEATHER)


def weather_local_hours(
    spark: SparkSession, data_dir: str, *, zone: str = CITY_TIME_ZONE
) -> DataFrame:
    """Convert observation times to the local date and hour used on tickets, accounting for daylight saving time."""
    local_time = _to_local_time(zone)
    return _read_observations(spark, data_dir).select(
        "borough",
        "observed_at",
        local_time.cast("date").alias("local_date"),
        hour(local_time).alias("local_hour"),
        "temp_c",
        "prcp",
    )


def weather_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for the snow, gust and sunshine measures to assess whether they are worth keeping."""
    weather = read_source(spark, data_dir, "weather_hours")
    readings = weather.unpivot(
        [], list(SPARSE_WEATHER_MEASURES), "measure_name", "reading"
    )
    reading = nan_to_null(col("reading")).alias("reading")
    return readings.groupBy("measure_name", reading).agg(count("*").alias("row_count"))


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    measures = {name: nan_to_null(col(name)) for name in WEATHER_MEASURES}
    weather = read_source(spark, data_dir, "weather_hours")
    normalized = weather.withColumns(
        {"borough": parse_borough_code(col("borough"), "slug"), **measures}
    )
    return normalized.filter(isnotnull("borough"))


def _to_local_time(zone: str) -> Column:
    return convert_timezone(lit("UTC"), lit(zone), "observed_at")
