"""Tests that approximate profiling statistics are within tolerance of the exact values."""

import pytest

from kerbline.plans import quality, quality_sql
from tests.comparison import run_sql


@pytest.fixture(params=["awkward_dir", "city_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_three_percent(spark, tables):
    exact_rows = run_sql(quality_sql.EXACT_DISTINCT_BY_YEAR, tables).to_pylist()
    estimates = {
        (row.data_year, row.borough): row
        for row in quality.approx_distinct_by_year(spark, tables).collect()
    }
    assert len(estimates) == len(exact_rows)
    for row in exact_rows:
        estimate = estimates[row["data_year"], row["borough"]]
        assert estimate.tickets == row["tickets"]
        for column in ("plates", "issuers", "street_names"):
            assert estimate[column] == pytest.approx(row[column], rel=0.03)


def test_approx_quantiles_are_within_rank_tolerance(spark, tables):
    counts_by_borough = (
        run_sql(quality_sql.TICKETS_PER_STREET_DAY, tables)
        .to_pandas()
        .groupby("borough")["tickets"]
    )
    estimates = quality.approx_street_day_quantiles(spark, tables).collect()
    assert len(estimates) == len(counts_by_borough)
    for row in estimates:
        exact_counts = counts_by_borough.get_group(row.borough)
        assert (row.street_days, row.max_count) == (
            len(exact_counts),
            exact_counts.max(),
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert (
                (exact_counts < estimate).sum() - 1
                <= quantile * len(exact_counts)
                <= (exact_counts <= estimate).sum() + 1
            )
