"""Tests for loading and splitting wide tables without a shuffle, using synthetic sources with every defect type."""

import re

import pytest
from fleetmart.marts.modeling import build_delivery_features
from fleetmart.operators import prefilter
from fleetmart.operators.copies import loaded_in_place, loaded_rows
from fleetmart.sources.parquet import read_table
from fleetmart.sources.schema import ROUTE_EVENTS
from tests.comparing import assert_same_rows, to_records


@pytest.mark.parametrize("broadcast_ids", [prefilter.MAX_BROADCAST_IDS, 0])
def test_loaded_in_place_matches_loaded_rows(
    cluster_like, awkward_dir, monkeypatch, broadcast_ids
):
    monkeypatch.setattr(prefilter, "MAX_BROADCAST_IDS", broadcast_ids)
    raw_df = read_table(cluster_like, awkward_dir, "route_events")
    expected = to_records(loaded_rows(raw_df, ROUTE_EVENTS))
    assert 0 < len(expected) < raw_df.count()
    assert_same_rows(
        loaded_in_place(raw_df, ROUTE_EVENTS), (row.values() for row in expected)
    )


def test_rows_with_unique_ids_are_not_shuffled(cluster_like, awkward_dir, capsys):
    loaded_in_place(
        read_table(cluster_like, awkward_dir, "route_events"), ROUTE_EVENTS
    ).explain()
    assert not re.search(r"\bExchange", capsys.readouterr().out)


def test_loaded_in_place_supports_column_pruning(cluster_like, awkward_dir, capsys):
    events_df = loaded_in_place(
        read_table(cluster_like, awkward_dir, "route_events"), ROUTE_EVENTS
    )
    events_df.select("delivery_id").explain("formatted")
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == {
        "event_id",
        "delivery_id",
    }
