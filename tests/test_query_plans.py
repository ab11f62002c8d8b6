"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from kerbline.operators import joins
from kerbline.plans import (
    attractions,
    cleaning,
    enrichment,
    locations,
    quality,
    side_reports,
    ticket_reports,
)
from kerbline.plans.sides import SIDE_TABLES
from kerbline.session import session_settings
from kerbline.sources.tables import read_source, read_tickets
from kerbline.streaming import messages
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        attractions.unmatched_attractions,
        locations.geocode_tickets,
        quality.distinct_value_counts,
        side_reports.enrichment_coverage,
        side_reports.street_context,
    ],
)
def test_plan_has_no_cartesian_product_nested_loop_join_or_python_udf(
    spark, awkward_dir, job
):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python")
    )


def test_enrichment_does_not_shuffle_tickets(spark, awkward_dir):
    lookups = [
        enrichment.build_side_lookup(side, side.load(spark, awkward_dir))
        for side in SIDE_TABLES.values()
    ]
    plan = get_physical_plan(
        enrichment.join_side_tables(
            cleaning.apply_cleaning_rules(read_tickets(spark, awkward_dir)), lookups
        )
    )
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "In(violation_county" in plan


def test_large_street_side_tables_share_one_shuffle_and_one_column_pruned_count(
    spark, awkward_dir, monkeypatch
):
    side_tables = [
        SIDE_TABLES[name] for name in ("schools", "attractions", "businesses")
    ]
    lookups = [
        enrichment.build_side_lookup(side, side.load(spark, awkward_dir))
        for side in side_tables
    ]
    count_plans = []
    original_settle_measured = joins.settle_measured

    def record_plan(df, *aggregates):
        count_plans.append(get_physical_plan(df))
        return original_settle_measured(df, *aggregates)

    monkeypatch.setattr(joins, "settle_measured", record_plan)
    with session_settings(spark, {joins.BROADCAST_LIMIT_SETTING: "0"}):
        plan = get_physical_plan(
            enrichment.join_side_tables(
                cleaning.apply_cleaning_rules(read_tickets(spark, awkward_dir)), lookups
            )
        )

    (count_plan,) = count_plans
    assert re.findall(r"ReadSchema: struct<(.*)>", count_plan) == [
        "street_code1:bigint,street_code2:bigint,street_code3:bigint,violation_county:string"
    ]
    assert len(re.findall(r"\) Exchange\nInput.*summons_number", plan)) == 1
    assert len(re.findall(r"\) SortMergeJoin", plan)) == 3


def test_report_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_physical_plan(ticket_reports.top_cross_streets(spark, awkward_dir))
    assert "ReadSchema: struct<street_name:string,intersecting_street:string>" in plan
    assert "EqualTo(street_name,Broadway)" in plan
    assert "TakeOrderedAndProject" in plan


def test_payload_is_parsed_once_when_filtered(spark, awkward_dir):
    decoded_df = messages.decode_messages(
        read_source(spark, awkward_dir, "ticket_messages"), ["latitude", "longitude"]
    )
    assert (
        get_physical_plan(decoded_df.filter("status = 'ok' AND latitude > 0")).count(
            "from_json"
        )
        == 1
    )
