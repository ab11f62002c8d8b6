"""Streaming consumer that labels each point with its hotspot as of the point's arrival.

Hotspots are refreshed at fixed point counts, and each point is labelled using the most recent refresh. Labels
therefore never depend on later points or on micro-batch boundaries. All refreshes within a micro-batch are
clustered in a single distributed job, grouped by refresh.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    lead,
    lit,
    sequence,
    when,
    zeroifnull,
)

from kerbline.operators.grid_clusters import (
    CELL_COLUMNS,
    MIN_CORE_WEIGHT,
    MIN_CELL_WEIGHT,
    hotspot_cells,
    with_nearest_hotspot,
)
from kerbline.operators.ranking import with_row_number
from kerbline.sources.folders import checkpoint_rows
from kerbline.sources.sinks import log_table
from kerbline.streaming.clusters import (
    DECAY_PER_DAY,
    DECAYED_SUM_COLUMNS,
    POINT_SCHEMA,
    SUMMARY_SCHEMA,
    update_summaries,
    apply_decay,
    read_points,
    with_centroid,
)
from kerbline.streaming.feed import DEFAULT_FEED, Feed
from kerbline.streaming.job import StreamJob, cached

REFRESH_INTERVAL_POINTS = 200_000

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshSchedule:
    """Hotspot refresh schedule: once per ``every`` points, after a warm-up that refreshes when the count doubles."""

    every: int

    @property
    def early(self) -> list[int]:
        """The point counts that trigger warm-up refreshes, excluding those too small to form a hotspot."""
        thresholds = (
            self.every >> shift for shift in range(self.every.bit_length(), 0, -1)
        )
        return [count for count in thresholds if count >= MIN_CORE_WEIGHT]

    def done_by(self, point_count: Column) -> Column:
        """Return the number of the latest refresh after ``point_count`` points, or 0 before the first refresh."""
        return sum(
            ((point_count >= count).cast("long") for count in self.early),
            floor(point_count / self.every),
        )

    def points_at(self, refresh_no: Column) -> Column:
        """Return the number of points included in the given refresh."""
        intervals = refresh_no - len(self.early)
        return when(intervals > 0, intervals * self.every).otherwise(
            get(lit([0, *self.early]), refresh_no.cast("int"))
        )


def stream_label_on_arrival(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    every: int = REFRESH_INTERVAL_POINTS,
    decay: float = DECAY_PER_DAY,
    feed: Feed = DEFAULT_FEED,
) -> DataFrame:
    """Label each geocoded ticket with its hotspot as of arrival, and log the hotspot count over time.

    ``arrival_no`` numbers the points by send time, and ``known_points`` is the number of points the label is based
    on. A null ``hotspot`` means noise. Labels are never updated. Each refresh appends a row to ``hotspot_counts``.
    """
    schedule = RefreshSchedule(every)
    job = StreamJob(spark, "label_on_arrival", out_dir, feed)
    cells_table = job.table("cells", f"refresh bigint, {SUMMARY_SCHEMA}")
    labels_table = job.table(
        "labels",
        f"{POINT_SCHEMA}, arrival_no bigint, known_points bigint, hotspot string",
    )
    counts_table = job.table("hotspot_counts", "known_points bigint, hotspots bigint")

    def label_and_update_state(
        state: DataFrame | None, points: DataFrame, batch_id: int
    ) -> DataFrame:
        """Write the batch's labels and return the cell summaries, keyed by the first refresh to include their points."""
        count_before = (
            0 if state is None else state.agg(zeroifnull(F.sum("points"))).first()[0]
        )
        last_refresh = schedule.done_by(lit(count_before))
        if state is not None:
            state = state.withColumn("refresh", greatest("refresh", last_refresh))

        arrival_no = col("arrival_no")
        numbered = with_row_number(
            points, ["sent_at", "message_id"], "arrival_no"
        ).drop("sent_at")
        numbered = numbered.withColumn("arrival_no", arrival_no + count_before + 1)
        points_to_add = numbered.withColumn(
            "refresh", schedule.done_by(arrival_no - 1) + 1
        )
        summaries = checkpoint_rows(
            update_summaries(state, points_to_add, decay, by=["refresh"])
        )

        count_after, latest_day = summaries.agg(
            zeroifnull(F.sum("points")), F.max("as_of")
        ).first()
        due_summaries = summaries.filter(
            col("refresh") <= schedule.done_by(lit(count_after))
        )
        known_points = schedule.points_at(col("refresh")).alias("known_points")
        hotspots = checkpoint_rows(
            hotspot_cells(
                _snapshot_cells_per_refresh(due_summaries, latest_day, decay),
                by=["refresh"],
            )
        )

        points_to_label = numbered.withColumn("refresh", schedule.done_by(arrival_no))
        labelled = with_nearest_hotspot(points_to_label, hotspots, by=["refresh"])
        labels_table.append(
            labelled.select("*", known_points).drop("refresh"), batch_id
        )
        new_refreshes = (
            due_summaries.filter(col("refresh") > last_refresh)
            .select("refresh")
            .distinct()
            .join(hotspots, "refresh", "left")
        )
        hotspot_counts = new_refreshes.groupBy(known_points).agg(
            count_distinct("hotspot").alias("hotspots")
        )
        log_table(log, "Hotspots", counts_table.append(hotspot_counts, batch_id))
        return summaries

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as points:
            cells_table.update(
                batch_id, lambda state: label_and_update_state(state, points, batch_id)
            )

    job.run(read_points(spark, data_dir, feed).writeStream.foreachBatch(process_batch))
    return labels_table.read()


def _snapshot_cells_per_refresh(
    summaries: DataFrame, latest_day: date | None, decay: float
) -> DataFrame:
    """Return the active cells at each refresh, from cumulative sums decayed to the latest day seen by that refresh."""
    refresh_days = summaries.groupBy("refresh").agg(
        F.max(F.max("as_of")).over(Window.orderBy("refresh")).alias("known_day")
    )
    cell_window = Window.partitionBy(CELL_COLUMNS).orderBy("refresh")
    valid_until = coalesce(
        lead("refresh").over(cell_window) - 1, summaries.agg(F.max("refresh")).scalar()
    )
    running_totals = {
        name: F.sum(name).over(cell_window) for name in ("points", *DECAYED_SUM_COLUMNS)
    }
    cumulative = (
        apply_decay(summaries, lit(latest_day).cast("date"), decay)
        .withColumns({**running_totals, "until": valid_until})
        .filter(col("points") >= MIN_CELL_WEIGHT)
        .withColumn("refresh", explode(sequence("refresh", "until")))
    )
    return with_centroid(
        apply_decay(cumulative.join(refresh_days, "refresh"), col("known_day"), decay)
    )
