"""Tests that approximate queries stay within their documented error bounds."""

import math

import pytest

from fleetmart import equivalent_sql
from fleetmart.analysis.queries import approx_delay_quantiles
from fleetmart.quality.profiles import QUANTILES
from fleetmart.quality.queries import approx_column_profile
from tests.comparing import index_by_key, connect_duckdb


def assert_near_rank(
    estimate: float, sorted_values: list, quantile: float, tolerance: float
):
    max_rank = len(sorted_values) - 1
    lower_rank = math.floor((quantile - tolerance) * max_rank) - 1
    upper_rank = math.ceil((quantile + tolerance) * max_rank) + 1
    assert (
        sorted_values[max(lower_rank, 0)]
        <= estimate
        <= sorted_values[min(upper_rank, max_rank)]
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_column_profile_is_within_error_bounds(cluster_like, request, tables):
    input_dir = request.getfixturevalue(tables)
    profiles = index_by_key(
        approx_column_profile(cluster_like, input_dir), "table_name", "column_name"
    )
    exact_profile_sql = f"""
        SELECT table_name, column_name, count(*), count(*) - count(cell), count(DISTINCT cell),
            list(number::DOUBLE ORDER BY number) FILTER (number IS NOT NULL)
        FROM ({equivalent_sql.get_term_sql("source_cells")})
        GROUP BY ALL"""
    for (
        table_name,
        column_name,
        row_count,
        null_count,
        distinct_count,
        sorted_values,
    ) in (
        connect_duckdb(input_dir).sql(exact_profile_sql).fetchall()
    ):
        profile = profiles.pop((table_name, column_name))
        assert (profile["row_count"], profile["null_count"]) == (row_count, null_count)
        assert profile["approx_unique_count"] == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )
        for name, quantile in QUANTILES.items():
            if sorted_values:
                assert_near_rank(profile[name], sorted_values, quantile, 0.005)
            else:
                assert profile[name] is None
    assert not profiles


def test_column_profile_of_empty_tables(spark, empty_dir):
    profiles = (
        approx_column_profile(spark, empty_dir)
        .select("row_count", "approx_unique_count", "q50")
        .collect()
    )
    assert profiles == [(0, 0, None)] * 81
