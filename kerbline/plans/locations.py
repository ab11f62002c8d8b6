"""Compute street centroids and use them to geocode tickets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count,
    expr,
    inline,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from kerbline.functions import geo
from kerbline.functions import tickets as ticket
from kerbline.functions.boroughs import parse_borough_code
from kerbline.functions.parsing import is_full_match
from kerbline.operators.joins import lookup_join
from kerbline.plans.dictionary import STREET_KEY
from kerbline.schemas import STREET_LOCATIONS
from kerbline.sources.folders import resolve_output_dir, join_path, checkpoint_rows
from kerbline.sources.sinks import store, write_csv
from kerbline.sources.tables import read_source, read_tickets

LOCATIONS_CSV = "street_locations_csv"
POSITION_COLUMNS = ["latitude", "longitude"]


def compute_street_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid ``longitude`` and ``latitude`` of each street whose segments have non-zero length.

    The centroid is the length-weighted mean of the street's edge midpoints. Edges are deduplicated
    regardless of direction.
    """
    next_vertices = F.slice("vertices", 2, size("vertices")).alias("following")
    edges = (
        _read_keyed_segments(spark, data_dir)
        .select(
            *STREET_KEY, inline(arrays_zip("vertices", next_vertices)).alias("a", "b")
        )
        .filter(
            "abs(a.x) + abs(a.y) + abs(b.x) + abs(b.y) < double('inf') AND (a.x != b.x OR a.y != b.y)"
        )
        .selectExpr(*STREET_KEY, "least(a, b) AS a", "greatest(a, b) AS b")
        .selectExpr(*STREET_KEY, "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2")
        .distinct()
        .withColumn("length", expr("hypot(x2 - x1, y2 - y1)"))
    )
    centroids = edges.groupBy(STREET_KEY).agg(
        expr("sum(length * (x1 + x2) / 2) / sum(length) AS x"),
        expr("sum(length * (y1 + y2) / 2) / sum(length) AS y"),
    )
    x, y = col("x"), col("y")
    return centroids.select(
        *STREET_KEY,
        geo.longitude(x, y).alias("longitude"),
        geo.latitude(x, y).alias("latitude")
    )


def with_position(df: DataFrame, locations: DataFrame, how: str = "inner") -> DataFrame:
    """Add the coordinates of each row's street. An inner join drops rows with no matching location.

    Five boroughs with five-digit street codes give at most 500,000 streets, so the locations are safe to broadcast.
    """
    return df.join(
        broadcast(locations.select(*STREET_KEY, *POSITION_COLUMNS)), STREET_KEY, how
    )


def build_street_locations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each street's segments into its names and centroid; write Parquet, plus CSV for streaming jobs."""
    sorted_names = sort_array(collect_set("street"))
    street_names = when(size(sorted_names) > 0, array_join(sorted_names, ", ")).alias(
        "street_names"
    )
    names_df = (
        _read_keyed_segments(spark, data_dir).groupBy(STREET_KEY).agg(street_names)
    )
    out_dir = resolve_output_dir(spark, out_dir)
    locations = store(
        names_df.join(compute_street_centroids(spark, data_dir), STREET_KEY, "left"),
        out_dir,
        "street_locations",
    )
    write_csv(locations, join_path(out_dir, LOCATIONS_CSV))
    return locations


def read_street_positions(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the CSV output of `build_street_locations`, dropping streets without coordinates."""
    locations = spark.read.csv(
        csv_path, STREET_LOCATIONS, header=True, escape='"', multiLine=True
    )
    return locations.select(*STREET_KEY, *POSITION_COLUMNS).dropna()


def geocode_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each ticket to its street's centroid, dropping tickets whose street has no coordinates."""
    tickets = (
        read_tickets(spark, data_dir)
        .filter(ticket.has_borough())
        .select(
            "summons_number",
            ticket.issue_time().alias("issue_date"),
            ticket.borough().alias("borough"),
            ticket.street_code().alias("street_code"),
        )
    )
    return with_position(tickets, compute_street_centroids(spark, data_dir)).select(
        *tickets.columns, *POSITION_COLUMNS
    )


def repeated_street_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct segments that share a street name with another segment and so need merging."""
    distinct_segments = (
        read_source(spark, data_dir, "street_segments").drop("segment_id").distinct()
    )
    segments = checkpoint_rows(
        distinct_segments.selectExpr(
            "street", "street_key", "zeroifnull(array_size(vertices)) AS vertex_count"
        )
    )
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = segments.withColumn("name", struct("street"))
    duplicate_names = (
        keyed_df.groupBy("name")
        .agg(count("*").alias("name_rows"))
        .filter("name_rows > 1")
    )
    return lookup_join(keyed_df, duplicate_names, ["name"]).drop("name")


def _read_keyed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    segments = read_source(spark, data_dir, "street_segments")
    return segments.filter(is_full_match(col("street_key"), r"[1-5]\d{5}")).withColumns(
        {
            "borough": parse_borough_code(substring("street_key", 1, 1), "digit"),
            "street_code": substring("street_key", 2, 5).try_cast("long"),
        }
    )
