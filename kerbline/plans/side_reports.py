"""Reports on tickets joined to the side tables.

The row-level joins are never materialized. Both inputs are pre-aggregated by join key and their counts multiplied,
which avoids skew: a street or day with a third of all tickets is still a single join input row. If ``stored_dir`` is
set, a report reads the cleaned tickets and side tables that upstream jobs wrote there instead of the sources.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
)

from kerbline.functions.text import token_count
from kerbline.operators.ranking import rank_top_n, ranking_order
from kerbline.plans.dictionary import STREET_KEY
from kerbline.plans.locations import compute_street_centroids, with_position
from kerbline.plans.sides import (
    ATTRACTIONS,
    BUSINESSES,
    EVENTS,
    SCHOOLS,
    WEATHER,
    SideTable,
)
from kerbline.plans.ticket_counts import count_tickets_per_key


def top_industries(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Rank industries by the number of tickets on their streets, counting each ticket once per business."""
    pair_counts = _count_join_pairs(spark, data_dir, stored_dir, BUSINESSES, "industry")
    return _rank_by_pair_count(
        pair_counts.filter(isnotnull("industry")), "industry", limit
    )


def top_event_types(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Rank event types by the number of tickets in the same borough and day, counting each ticket once per event."""
    pair_counts = _count_join_pairs(spark, data_dir, stored_dir, EVENTS, "event_type")
    return _rank_by_pair_count(
        pair_counts.filter(isnotnull("event_type")), "event_type", limit
    )


def top_precinct_spans(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Rank the number of police precincts per event by ticket count; tickets with no event count under 0."""
    pair_counts = _count_join_pairs(
        spark, data_dir, stored_dir, EVENTS, "police_precinct", "left"
    )
    return _rank_by_pair_count(
        pair_counts.withColumn("precinct_count", token_count(col("police_precinct"))),
        "precinct_count",
        limit,
    )


def top_tourist_spots(
    spark: SparkSession,
    data_dir: str,
    *,
    stored_dir: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Rank attractions by the number of tickets on their streets.

    Tickets with no named attraction form a final null row with a count of 0.
    """
    pair_counts = _count_join_pairs(
        spark, data_dir, stored_dir, ATTRACTIONS, "tourist_spot", "left"
    )
    return _rank_by_pair_count(
        pair_counts.withColumn("pairs", expr("if(tourist_spot IS NULL, 0, pairs)")),
        "tourist_spot",
        limit,
    )


def tickets_vs_students(
    spark: SparkSession, data_dir: str, *, stored_dir: str | None = None
) -> DataFrame:
    """Count ticket-school pairs per borough and sum school enrollment over those pairs."""
    return (
        _count_join_pairs(spark, data_dir, stored_dir, SCHOOLS, "total_students")
        .groupBy("borough")
        .agg(
            F.sum("pairs").alias("pairs"),
            expr("zeroifnull(sum(pairs * total_students)) AS total_students"),
        )
    )


def enrichment_coverage(
    spark: SparkSession, data_dir: str, *, stored_dir: str | None = None
) -> DataFrame:
    """Report how many tickets each side table matches and how many rows a left join to it would produce."""
    street_coverage = _compute_join_coverage(
        spark, data_dir, stored_dir, SCHOOLS, [BUSINESSES, ATTRACTIONS]
    )
    time_coverage = _compute_join_coverage(
        spark, data_dir, stored_dir, WEATHER, [EVENTS]
    )
    return street_coverage.union(time_coverage).selectExpr(
        "side",
        "tickets",
        "matched_rows + tickets - matched_tickets AS joined_rows",
        "matched_rows",
        "matched_tickets",
    )


def street_context(
    spark: SparkSession, data_dir: str, *, stored_dir: str | None = None
) -> DataFrame:
    """Return the ticket, business, attraction and school counts and the centroid of each ticketed street."""
    side_tables = {
        "business_rows": BUSINESSES,
        "attraction_rows": ATTRACTIONS,
        "school_rows": SCHOOLS,
    }
    streets = count_tickets_per_key(
        spark, data_dir, ["borough", "street"], stored_dir
    ).toDF(*STREET_KEY, "tickets")
    for count_col, side_table in side_tables.items():
        counts = (
            side_table.load(spark, data_dir, stored_dir)
            .groupBy(STREET_KEY)
            .agg(count("*").alias(count_col))
        )
        streets = streets.join(counts, STREET_KEY, "left")
    valid_streets = streets.filter(isnotnull("street_code")).fillna(
        0, list(side_tables)
    )
    return with_position(
        valid_streets, compute_street_centroids(spark, data_dir), "left"
    )


def _count_side_rows_per_key(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None,
    side_table: SideTable,
    *group_cols: str,
) -> DataFrame:
    """Count the side table's rows by join key and ``group_cols``, naming the count column after the table."""
    join_keys = (col(column).alias(key) for key, column in side_table.keys.items())
    return (
        side_table.load(spark, data_dir, stored_dir)
        .groupBy(*join_keys, *group_cols)
        .agg(count("*").alias(side_table.name))
    )


def _count_join_pairs(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None,
    side_table: SideTable,
    group_col: str,
    how: str = "inner",
) -> DataFrame:
    """Count joined rows as ``pairs`` by join key and ``group_col``. A left join counts each unmatched ticket once."""
    ticket_counts = count_tickets_per_key(spark, data_dir, side_table.keys, stored_dir)
    joined = ticket_counts.join(
        _count_side_rows_per_key(spark, data_dir, stored_dir, side_table, group_col),
        list(side_table.keys),
        how,
    )
    return joined.withColumn("pairs", expr(f"tickets * coalesce({side_table.name}, 1)"))


def _rank_by_pair_count(
    pair_counts: DataFrame, group_col: str, limit: int
) -> DataFrame:
    return rank_top_n(
        pair_counts.groupBy(group_col).agg(F.sum("pairs").alias("pairs")),
        ranking_order("pairs", group_col),
        limit,
    )


def _compute_join_coverage(
    spark: SparkSession,
    data_dir: str,
    stored_dir: str | None,
    finest_table: SideTable,
    coarser_tables: list[SideTable],
) -> DataFrame:
    """Compute join coverage from a single ticket aggregation at the grain of ``finest_table``.

    Its join keys must include those of every table in ``coarser_tables``.
    """
    side_tables = [finest_table, *coarser_tables]
    counts = reduce(
        lambda acc, side_table: acc.join(
            _count_side_rows_per_key(spark, data_dir, stored_dir, side_table),
            list(side_table.keys),
            "left",
        ),
        side_tables,
        count_tickets_per_key(spark, data_dir, finest_table.keys, stored_dir),
    )
    metrics = (
        struct(
            lit(side_table.name).alias("side"),
            expr("zeroifnull(sum(tickets)) AS tickets"),
            expr(f"zeroifnull(sum(tickets * {side_table.name})) AS matched_rows"),
            expr(
                f"zeroifnull(sum(tickets) FILTER (WHERE {side_table.name} > 0)) AS matched_tickets"
            ),
        )
        for side_table in side_tables
    )
    return counts.agg(array(*metrics).alias("sides")).select(inline("sides"))
