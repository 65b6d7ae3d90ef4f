"""Tests that approximate reports are within tolerance of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from reelcast.plans import quality, quality_sql
from tests.support import run_duckdb, get_sample_data_dir, collect_tuples


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd):
    return odd if request.param == "odd" else get_sample_data_dir("sf0.1")


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    sorted_values_sql = f"""
        SELECT split, column_name, list(number ORDER BY number)
        FROM ({quality_sql.NUMERIC_VALUES}) WHERE number IS NOT NULL GROUP BY ALL
    """
    values_by_key = {
        (split, column): values
        for split, column, values in collect_tuples(
            run_duckdb(data_dir, sorted_values_sql)
        )
    }
    estimates = collect_tuples(quality.approx_feature_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, pct) for key in values_by_key for pct in quality.PERCENTILES
    )
    for split, column, pct, n_values, estimate in estimates:
        values = values_by_key[split, column]
        ranks = range(
            bisect_left(values, estimate) + 1, bisect_right(values, estimate) + 1
        )
        assert n_values == len(values)
        assert any(
            abs(rank - n_values * pct / 100) <= 0.001 * n_values + 1 for rank in ranks
        )


def test_approx_rater_counts_are_within_ten_percent(spark, data_dir):
    exact = sorted(
        collect_tuples(run_duckdb(data_dir, quality_sql.EXACT_RATERS_PER_TITLE))
    )
    estimates = sorted(collect_tuples(quality.approx_raters_per_title(spark, data_dir)))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    for (*_, estimate), (*_, n_raters) in zip(estimates, exact):
        assert abs(estimate - n_raters) <= max(0.1 * n_raters, 2)
