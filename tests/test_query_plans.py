"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from fleetmart.catalog import REPORTS
from fleetmart.session import session_settings


@pytest.fixture
def plan_of(cluster_like, clean_dir, capsys):
    def explain_report(name: str) -> str:
        with session_settings(
            cluster_like, {"spark.sql.debug.maxToStringFields": "1000"}
        ):
            REPORTS[name](cluster_like, clean_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_report


@pytest.mark.parametrize(
    "name",
    [
        "baseline_metrics",
        "dq_maintenance_overlap",
        "dq_preperiod_maintenance",
        "dq_breakdown_repair",
    ],
)
def test_aggregates_and_time_range_checks_avoid_nested_loop_joins_and_python_udfs(
    plan_of, name
):
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan_of(name))


def test_delivery_dataset_does_not_force_broadcast_joins(plan_of):
    assert "BroadcastExchange" not in plan_of("delivery_dataset")


@pytest.mark.parametrize(
    "name",
    [
        "mart_route_daily",
        "event_comparisons",
        "profitability_segments",
        "route_rankings",
    ],
)
def test_sources_are_scanned_once_and_long_text_is_not_shuffled(plan_of, name):
    plan = plan_of(name)
    read_schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert len(read_schemas) == len(set(read_schemas)) >= 4
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert shuffle_inputs and not any(
        "notes_code" in columns for columns in shuffle_inputs
    )


def test_applies_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("dq_breakdown_repair")
    assert "EqualTo(event_type,breakdown)" in plan
    assert "ReadSchema: struct<delivery_id:bigint,vehicle_id:bigint>" in plan


def test_route_daily_mart_avoids_sort_aggregate(plan_of):
    assert "SortAggregate" not in plan_of("mart_route_daily")


def test_primary_key_checks_share_one_scan_per_table(plan_of):
    assert plan_of("dq_primary_key").count("ReadSchema") == 8
