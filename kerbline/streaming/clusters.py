"""Streaming consumers that maintain spatial clusters of tickets with exponential time decay.

A point's weight is ``2 ^ (-decay * age)``, where age is the number of days from its issue date to the latest one.
The state is one summary per grid cell, holding sums decayed to that cell's latest day. Summaries can be merged in
any order, so late data needs no special handling and the state does not grow over time.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, isnotnull

from kerbline.operators.grid_clusters import (
    CELL_COLUMNS,
    MIN_CORE_WEIGHT,
    MIN_CELL_WEIGHT,
    hotspot_cells,
    with_grid_cell,
    with_nearest_hotspot,
)
from kerbline.operators.ranking import top_n_by_key
from kerbline.streaming.feed import DEFAULT_FEED, Feed
from kerbline.streaming.job import StreamJob, cached
from kerbline.streaming.messages import read_valid_messages

DECAY_PER_DAY = 0.001
LATEST_POINTS = 100_000

DECAYED_SUM_COLUMNS = ("weight", "latitude_sum", "longitude_sum")
SUMMARY_SCHEMA = """
    cell_lat int, cell_lon int, as_of date, points bigint, weight double, latitude_sum double, longitude_sum double
"""
POINT_SCHEMA = (
    "message_id bigint, issue_date timestamp_ntz, latitude double, longitude double"
)

log = logging.getLogger(__name__)


def read_points(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the stream of valid messages that have coordinates."""
    messages = read_valid_messages(
        spark, data_dir, feed, ["latitude", "longitude"]
    ).filter(isnotnull("latitude"))
    return messages.select(
        "message_id", "sent_at", "issue_date", "latitude", "longitude"
    )


def apply_decay(summaries: DataFrame, target_day: Column, decay: float) -> DataFrame:
    """Rescale the summaries' decayed sums from their ``as_of`` date to ``target_day``."""
    factor = F.pow(2.0, datediff("as_of", "_day") * decay)
    decayed_cols = {name: col(name) * factor for name in DECAYED_SUM_COLUMNS}
    return (
        summaries.withColumn("_day", target_day)
        .withColumns({**decayed_cols, "as_of": col("_day")})
        .drop("_day")
    )


def update_summaries(
    summaries: DataFrame | None, points: DataFrame, decay: float, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate points by grid cell and merge them into the existing summaries, if any."""
    keys = [*by, *CELL_COLUMNS]
    partial_sums = (
        with_grid_cell(points)
        .groupBy(*keys, col("issue_date").cast("date").alias("as_of"))
        .agg(
            count("*").alias("points"),
            count("*").cast("double").alias("weight"),
            F.sum("latitude").alias("latitude_sum"),
            F.sum("longitude").alias("longitude_sum"),
        )
    )
    if summaries is not None:
        partial_sums = partial_sums.unionByName(summaries)
    decayed = apply_decay(
        partial_sums, F.max("as_of").over(Window.partitionBy(keys)), decay
    )
    return decayed.groupBy(*keys, "as_of").agg(
        *(F.sum(name).alias(name) for name in ("points", *DECAYED_SUM_COLUMNS))
    )


def with_centroid(summaries: DataFrame) -> DataFrame:
    """Keep summaries with at least `MIN_CELL_WEIGHT` and add their centroid as ``latitude`` and ``longitude``."""
    centroid_cols = {
        name: expr(f"{name}_sum / weight") for name in ("latitude", "longitude")
    }
    return summaries.filter(col("weight") >= MIN_CELL_WEIGHT).withColumns(centroid_cols)


def get_active_cells(summaries: DataFrame, decay: float) -> DataFrame:
    """Return the cells that meet the minimum weight after decaying to the latest day across all cells."""
    return with_centroid(
        apply_decay(summaries, summaries.agg(F.max("as_of")).scalar(), decay)
    )


def stream_micro_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decay: float = DECAY_PER_DAY,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Maintain time-decayed density summaries of ticket locations and return the active cells."""
    job = StreamJob(spark, "micro_clusters", out_dir, feed)
    cells_table = job.table("cells", SUMMARY_SCHEMA)

    def process_batch(points: DataFrame, batch_id: int) -> None:
        cells_table.update(
            batch_id, lambda state: update_summaries(state, points, decay)
        )

    job.run(read_points(spark, data_dir, feed).writeStream.foreachBatch(process_batch))
    is_core = (col("weight") >= MIN_CORE_WEIGHT).alias("is_core")
    return get_active_cells(cells_table.read(), decay).select(
        *CELL_COLUMNS, "points", "weight", "latitude", "longitude", is_core
    )


def stream_hotspots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    decay: float = DECAY_PER_DAY,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Maintain a table of the current hotspot cells and log the hotspot count after each micro-batch."""
    job = StreamJob(spark, "hotspots", out_dir, feed)
    cells_table = job.table("cells", SUMMARY_SCHEMA)
    hotspots_table = job.table(
        "hotspots",
        "cell_lat int, cell_lon int, weight double, hotspot string, hotspot_cells bigint",
    )

    def process_batch(points: DataFrame, batch_id: int) -> None:
        summaries = cells_table.update(
            batch_id, lambda state: update_summaries(state, points, decay)
        )
        hotspots = hotspot_cells(get_active_cells(summaries, decay)).select(
            *CELL_COLUMNS, "weight", "hotspot", "hotspot_cells"
        )
        observation = Observation()
        hotspots_table.replace(
            hotspots.observe(
                observation,
                expr("count_if(hotspot = cell_lat || ':' || cell_lon) AS hotspots"),
            )
        )
        log.info(
            "%d hotspots after micro-batch %d", observation.get["hotspots"], batch_id
        )

    job.run(read_points(spark, data_dir, feed).writeStream.foreachBatch(process_batch))
    return hotspots_table.read()


def stream_assign_hotspots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    latest: int = LATEST_POINTS,
    decay: float = DECAY_PER_DAY,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Maintain the ``latest`` points by issue time, each labelled with its current hotspot, for the cluster map."""
    job = StreamJob(spark, "assign_hotspots", out_dir, feed)
    cells_table = job.table("cells", SUMMARY_SCHEMA)
    latest_table = job.table("latest_points", POINT_SCHEMA)
    labelled_table = job.table("labelled_points", f"{POINT_SCHEMA}, hotspot string")

    def get_latest_points(state: DataFrame | None, points: DataFrame) -> DataFrame:
        return top_n_by_key(
            points if state is None else points.unionByName(state),
            ["issue_date", "message_id"],
            latest,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.drop("sent_at")) as points:
            summaries = cells_table.update(
                batch_id, lambda state: update_summaries(state, points, decay)
            )
            latest_points = latest_table.update(
                batch_id, lambda state: get_latest_points(state, points)
            )
        labelled_table.replace(
            with_nearest_hotspot(
                latest_points, hotspot_cells(get_active_cells(summaries, decay))
            )
        )

    job.run(read_points(spark, data_dir, feed).writeStream.foreachBatch(process_batch))
    return labelled_table.read()
