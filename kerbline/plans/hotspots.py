"""Spatial clustering of historical tickets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull

from kerbline.operators.grid_clusters import CELL_COLUMNS, hotspot_cells, with_grid_cell
from kerbline.plans.dictionary import STREET_KEY
from kerbline.plans.locations import (
    POSITION_COLUMNS,
    compute_street_centroids,
    with_position,
)
from kerbline.plans.ticket_counts import count_tickets_per_key


def ticket_hotspots_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's hotspots with their size and weighted centroid, to track how they move over time."""
    street_counts = count_tickets_per_key(
        spark, data_dir, ["borough", "street", "year"]
    ).toDF(*STREET_KEY, "data_year", "weight")
    geocoded_df = with_position(
        street_counts.filter(isnotnull("data_year")),
        compute_street_centroids(spark, data_dir),
    )
    cells = (
        with_grid_cell(geocoded_df)
        .groupBy("data_year", *CELL_COLUMNS)
        .agg(F.sum("weight").alias("weight"), *_weighted_mean_position())
    )
    return (
        hotspot_cells(cells, by=["data_year"])
        .groupBy("data_year", "hotspot")
        .agg(
            count("*").alias("cells"),
            F.sum("weight").alias("tickets"),
            *_weighted_mean_position(),
        )
    )


def _weighted_mean_position() -> list[Column]:
    return [
        expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in POSITION_COLUMNS
    ]
