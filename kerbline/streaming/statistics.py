"""Ticket counts per scope and calendar period, and the reports derived from them.

A *scope* is the whole city, a borough or a street. A period is *observed* if it contains any ticket, and *closed*
once a later period is observed. Starting from its first ticket, a scope has a count of 0 in every observed period
where it has no tickets. Zero counts do not affect sums, so they are never stored; only their number is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    create_map,
    date_add,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
)

from kerbline.functions.calendar import period_start

SCOPE_COLUMNS = ["scope_kind", "borough", "street_code"]
PERIOD_COLUMNS = ["period_kind", "period_start"]
TOP_N_SCOPES = 10

COUNTS_SCHEMA = """
    scope_kind string, borough string, street_code bigint, period_kind string, period_start date, tickets bigint
"""
STATISTICS_SCHEMA = """
    periods bigint, tickets bigint, mean_count double, std_count double, min_count bigint, max_count bigint
"""

# Aggregates over the non-zero counts. The sum of squares uses decimals because it would quickly overflow a bigint.
_MOMENT_AGGREGATES = {
    "tickets": "zeroifnull(sum({0}))",
    "_squares": "sum(CAST({0} AS decimal(18, 0)) * CAST({0} AS decimal(18, 0)))",
    "_nonzero": "count({0})",
    "_least": "min({0})",
    "_most": "max({0})",
}


def scope_key() -> Column:
    """Build the ``scope_key`` column: ``all``, a borough code, or a street key such as ``NY:870``."""
    return expr(
        "if(borough IS NULL, 'all', concat_ws(':', borough, string(street_code))) AS scope_key"
    )


def explode_scopes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per scope it belongs to, based on its ``borough`` and ``street_code``."""
    stack_expr = "stack(3, 'all', NULL, NULL, 'borough', borough, NULL, 'street', borough, street_code)"
    other_columns = [name for name in df.columns if name not in SCOPE_COLUMNS]
    return df.selectExpr(
        f"{stack_expr} AS ({', '.join(SCOPE_COLUMNS)})", *other_columns
    ).filter(
        "scope_kind = 'all' OR borough IS NOT NULL AND (scope_kind = 'borough' OR street_code IS NOT NULL)"
    )


def period_counts(tickets: DataFrame, period_kinds: Sequence[str]) -> DataFrame:
    """Count ``tickets`` per scope and ``issue_date`` period, for each of the given period kinds."""
    daily_counts = tickets.groupBy(
        "borough", "street_code", F.col("issue_date").cast("date").alias("day")
    ).count()
    period_starts = create_map(
        *(
            col
            for kind in period_kinds
            for col in (lit(kind), period_start(F.col("day"), kind))
        )
    )
    exploded_df = explode_scopes(daily_counts).select(
        *SCOPE_COLUMNS, explode(period_starts).alias(*PERIOD_COLUMNS), "count"
    )
    return exploded_df.groupBy(*SCOPE_COLUMNS, *PERIOD_COLUMNS).agg(
        F.sum("count").alias("tickets")
    )


def with_closed_flag(counts: DataFrame) -> DataFrame:
    """Add a ``closed`` column indicating whether each row's period is closed."""
    latest_periods = (
        _get_observed_periods(counts)
        .groupBy("period_kind")
        .agg(F.max("period_start").alias("_latest"))
    )
    # There are only three period kinds, so at most three rows are broadcast.
    joined_df = counts.join(broadcast(latest_periods), "period_kind")
    return joined_df.selectExpr(*counts.columns, "period_start < _latest AS closed")


def with_running_total(counts: DataFrame) -> DataFrame:
    """Add a running ``total`` per scope, ordered by period. Each window partition has at most one row per day."""
    return counts.withColumn(
        "total",
        F.sum("tickets").over(
            Window.partitionBy(SCOPE_COLUMNS).orderBy("period_start")
        ),
    )


def compute_scope_totals(counts: DataFrame) -> DataFrame:
    """Compute the ``total`` per scope. ``counts`` must contain a single period kind."""
    return counts.groupBy(SCOPE_COLUMNS).agg(F.sum("tickets").alias("total"))


def rank_top_scopes(
    totals: DataFrame, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the top ten scopes of each kind, ranked by ``total``. Each task shuffles only its local top ten."""
    window = Window.partitionBy(*partition_columns, "scope_kind").orderBy(
        desc("total"), "borough", "street_code"
    )
    return totals.withColumn("rank_no", row_number().over(window)).filter(
        F.col("rank_no") <= TOP_N_SCOPES
    )


def build_period_report(
    counts: DataFrame, period_kind: str, include_open: bool = False
) -> DataFrame:
    """Compute statistics of the top scopes' daily counts per closed month, or monthly counts per closed year.

    Streets are ranked by running total, so a street can be a top scope in a period where it had no tickets.
    Totals never decrease, so it must also have been a top scope in its last period with tickets. Only those few rows
    are forward-filled, which avoids a cross join of streets and periods. ``include_open`` adds the latest period.
    """
    report_period = period_start(F.col("period_start"), period_kind).alias(
        "period_start"
    )
    calendar = (
        _get_observed_periods(counts)
        .groupBy(report_period)
        .agg(collect_list("period_start").alias("_observed"))
    )
    latest_period = (
        _get_observed_periods(counts)
        .agg(period_start(F.max("period_start"), period_kind))
        .scalar()
    )
    exclusive_end = date_add(latest_period, 1) if include_open else latest_period

    moments_df = counts.groupBy(*SCOPE_COLUMNS, report_period).agg(
        *_build_moment_columns("tickets"), F.min("period_start").alias("_first")
    )
    next_active_period = lead("period_start").over(
        Window.partitionBy(SCOPE_COLUMNS).orderBy("period_start")
    )
    top_scopes = rank_top_scopes(
        with_running_total(moments_df).withColumn("_until", next_active_period),
        ["period_start"],
    )
    filled_df = (
        top_scopes.withColumn("_until", coalesce("_until", exclusive_end))
        .withColumnRenamed("period_start", "_since")
        .withColumn(
            "period_start",
            expr(f"explode(sequence(_since, _until, INTERVAL 1 {period_kind}))"),
        )
        .filter("period_start < _until")
        .withColumns(
            {
                name: expr(f"if(period_start = _since, {name}, 0)")
                for name in _MOMENT_AGGREGATES
            }
        )
    )
    # Count all observed sub-periods for a scope with earlier tickets. For a new scope, start at its first ticket.
    num_periods = expr(
        "bigint(size(filter(_observed, part -> total > tickets OR part >= _first)))"
    )
    report_df = rank_top_scopes(
        filled_df.join(calendar, "period_start"), ["period_start"]
    ).withColumn("periods", num_periods)
    return report_df.select(
        "period_start",
        "scope_kind",
        scope_key(),
        "rank_no",
        "total",
        *_build_statistics_columns(),
    )


def build_overall_report(counts: DataFrame) -> DataFrame:
    """Compute statistics of the top scopes' counts over all closed days, months and years to date."""
    top_scopes = rank_top_scopes(
        compute_scope_totals(counts.filter("period_kind = 'year'"))
    ).select(scope_key(), "total")
    num_later_periods = (
        row_number().over(
            Window.partitionBy("period_kind").orderBy(desc("period_start"))
        )
        - 1
    )
    calendar = _get_observed_periods(counts).select(
        *PERIOD_COLUMNS, num_later_periods.cast("long").alias("_later")
    )
    # The top scopes are small enough to broadcast: the city, five boroughs and ten streets.
    joined_df = (
        counts.select("*", scope_key())
        .join(broadcast(top_scopes), "scope_key")
        .join(calendar, PERIOD_COLUMNS)
    )
    group_keys = ["scope_kind", "scope_key", "period_kind", "total"]
    moments_df = joined_df.groupBy(group_keys).agg(
        *_build_moment_columns("if(_later > 0, tickets, NULL)"),
        F.max("_later").alias("periods"),
    )
    return moments_df.select(*group_keys, *_build_statistics_columns())


def _get_observed_periods(counts: DataFrame) -> DataFrame:
    return counts.filter("scope_kind = 'all'")


def _build_moment_columns(count_expr: str) -> list[Column]:
    return [
        expr(f"{template.format(count_expr)} AS {name}")
        for name, template in _MOMENT_AGGREGATES.items()
    ]


def _build_statistics_columns() -> list[Column]:
    """Build summary statistics over ``periods`` counts from the moments of the non-zero counts.

    The variance uses exact integer arithmetic, so identical counts have a standard deviation of exactly 0.
    """
    expressions = (
        "periods",
        "tickets",
        "try_divide(tickets, periods) AS mean_count",
        "try_divide(sqrt(periods * _squares - CAST(tickets AS decimal(18, 0)) * tickets), periods) AS std_count",
        "if(_nonzero < periods, 0, _least) AS min_count",
        "_most AS max_count",
    )
    return [expr(expression) for expression in expressions]
