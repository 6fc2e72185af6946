"""Test that streams and merges produce the same tables regardless of input order, batching or failures."""

from collections import Counter, defaultdict
from datetime import UTC, date
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetmart.marts import tables
from fleetmart.marts.dataset import Dataset
from fleetmart.plans.refresh import RouteDayMart
from fleetmart.sources import upserts
from fleetmart.sources.schema import DELIVERIES, ROUTE_EVENTS
from fleetmart.sources.upserts import UpsertTable
from fleetmart.streaming import incidents, screening
from fleetmart.streaming.feeds import read_parquet_stream
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    to_arrow_table,
    to_dataframe,
    delivery,
    make_event,
    hours_after_start,
    order,
    make_table_reader,
    make_vehicle,
)
from tests.comparing import assert_same_rows, index_by_key, to_records


class Crash(Exception):
    """Simulated node failure."""


def inject_upsert_failure(monkeypatch, should_fail, after_writing: bool):
    """Fail the first upsert matching `should_fail`, either before or after it writes its rows."""
    original_upsert = UpsertTable.upsert
    failed_batches = []

    def flaky_upsert(table, updates_df, batch_id):
        if failed_batches or not should_fail(table, batch_id):
            return original_upsert(table, updates_df, batch_id)
        failed_batches.append(batch_id)
        if after_writing:
            original_upsert(table, updates_df, batch_id)
        raise Crash

    monkeypatch.setattr(UpsertTable, "upsert", flaky_upsert)


def write_landing_files(
    landing_dir: Path, table_name: str, *batches: list[dict]
) -> str:
    landing_dir.mkdir(exist_ok=True)
    for rows in batches:
        pq.write_table(
            to_arrow_table(table_name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
    return str(landing_dir)


@pytest.fixture
def event_feed(spark, tmp_path):
    """Return a three-batch event stream and its distinct events that have all required fields.

    The last batch contains duplicates of rows from the first.
    """
    rows = generate_edge_case_tables(seed=1)["route_events"]
    landing_dir = write_landing_files(
        tmp_path / "landing",
        "route_events",
        rows[::2],
        rows[1::2],
        rows[:100:2] * 3 + [make_event(9001, 1)],
    )
    distinct_events = {
        tuple(row.items())
        for row in to_arrow_table(
            "route_events", [*rows, make_event(9001, 1)]
        ).to_pylist()
    }
    valid_events = [
        row
        for row in map(dict, distinct_events)
        if all(row[column] is not None for column in ROUTE_EVENTS.required)
    ]
    return (
        read_parquet_stream(spark, landing_dir, "route_events", files_per_batch=1),
        valid_events,
    )


def run_with_crash_recovery(start_query, monkeypatch, after_writing):
    inject_upsert_failure(
        monkeypatch, lambda table, batch_id: batch_id == "1", after_writing
    )
    with pytest.raises(StreamingQueryException, match="Crash"):
        start_query().awaitTermination()
    start_query().awaitTermination()


@pytest.mark.parametrize("after_writing", [False, True])
def test_delivery_totals_stream_recovers_from_crash(
    cluster_like, event_feed, tmp_path, monkeypatch, after_writing
):
    stream_df, events = event_feed
    run_with_crash_recovery(
        lambda: incidents.start_delivery_totals_stream(stream_df, str(tmp_path)),
        monkeypatch,
        after_writing,
    )
    events_by_delivery = defaultdict(list)
    for row in events:
        events_by_delivery[row["delivery_id"]].append(row)
    totals_df = incidents.get_delivery_totals_table(cluster_like, str(tmp_path)).read()
    assert_same_rows(
        totals_df.select(
            "delivery_id", "event_count", "event_extra_cost", "last_event_at"
        ),
        (
            (
                delivery_id,
                len(group),
                sum(row["extra_cost"] for row in group),
                max(row["event_at"] for row in group),
            )
            for delivery_id, group in events_by_delivery.items()
        ),
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_route_day_costs_stream_recovers_from_crash(
    cluster_like, event_feed, tmp_path, monkeypatch, after_writing
):
    stream_df, events = event_feed
    known_ids = range(1, 300)
    deliveries = to_dataframe(
        cluster_like, "deliveries", [delivery(delivery_id) for delivery_id in known_ids]
    )
    orders = to_dataframe(
        cluster_like,
        "freight_orders",
        [order(order_id, route_id=order_id % 4) for order_id in known_ids],
    )
    run_with_crash_recovery(
        lambda: incidents.start_route_day_costs_stream(
            stream_df, deliveries, orders, str(tmp_path)
        ),
        monkeypatch,
        after_writing,
    )
    delays_by_route_day = defaultdict(list)
    for row in (row for row in events if row["delivery_id"] in known_ids):
        day = (
            row["event_at"]
            .replace(tzinfo=UTC)
            .astimezone(ZoneInfo("Europe/Moscow"))
            .date()
        )
        delays_by_route_day[row["delivery_id"] % 4, day].append(row["delay_minutes"])
    costs_df = incidents.get_route_day_costs_table(cluster_like, str(tmp_path)).read()
    expected = (
        (*key, len(delays), sum(delays)) for key, delays in delays_by_route_day.items()
    )
    assert_same_rows(
        costs_df.select("route_id", "calendar_date", "event_count", "delay_minutes"),
        expected,
    )


def test_validation_streams_process_rows_exactly_once_across_restarts(spark, tmp_path):
    cases = [
        ("accepted", delivery(1)),
        ("accepted", delivery(1)),
        ("accepted", delivery(2, fuel_cost=5_000_001)),
        ("missing_required_value", delivery(-3, delivery_status=" ")),
        ("non_positive_primary_key", delivery(0, delivery_status="Delivered")),
        ("unknown_category", delivery(4, delivery_status="Delivered", toll_cost=-1)),
        ("invalid_numeric_value", delivery(5, distance_actual_km=0, toll_cost=None)),
        (
            "missing_status_required_value",
            delivery(6, toll_cost=None, actual_delivery_at=hours_after_start(0)),
        ),
        (
            "status_completion_conflict",
            delivery(
                7, delivery_status="failed", actual_delivery_at=hours_after_start(0)
            ),
        ),
        ("chronology_violation", delivery(8, actual_delivery_at=hours_after_start(0))),
    ]
    rows = [row for _, row in cases]
    output_dir = str(tmp_path / "out")
    for batches in ([rows[:1], rows[1:5]], [], [rows[5:]]):
        stream_df = read_parquet_stream(
            spark,
            write_landing_files(tmp_path / "landing", "deliveries", *batches),
            "deliveries",
            files_per_batch=1,
        )
        for query in screening.start_delivery_validation_streams(stream_df, output_dir):
            query.awaitTermination()

    counts = Counter(outcome for outcome, _ in cases)
    assert_same_rows(
        screening.count_outcomes(spark, output_dir),
        ((outcome, n, int(outcome == "accepted")) for outcome, n in counts.items()),
    )
    quarantined_df = screening.read_output_table(
        spark, output_dir, "quarantine"
    ).select(DELIVERIES.columns)
    assert_same_rows(
        quarantined_df,
        (row.values() for row in to_arrow_table("deliveries", rows[3:]).to_pylist()),
    )


def test_merge_rewrites_only_affected_days_after_crash(spark, tmp_path, monkeypatch):
    sources = {
        "vehicles": [make_vehicle(1)],
        "freight_orders": [order(order_id) for order_id in range(1, 6)],
        "deliveries": [
            *map(delivery, range(1, 5)),
            delivery(
                5,
                planned_departure_at=hours_after_start(72),
                actual_delivery_at=hours_after_start(140),
            ),
        ],
        "route_events": [
            make_event(1, 1),
            make_event(2, 4),
            make_event(3, 2, event_type="breakdown", extra_cost=900),
        ],
    }
    dataset = Dataset(make_table_reader(spark, sources))
    mart = RouteDayMart(spark, str(tmp_path))
    events = dataset.loaded("route_events")
    mart.merge(
        dataset.journeys.filter("delivery_id <= 3"),
        events.filter("event_id <= 2"),
        "first",
    )

    second_batch = (
        dataset.journeys.filter("delivery_id > 3"),
        events.filter("event_id > 2"),
        "second",
    )
    inject_upsert_failure(
        monkeypatch, lambda table, batch_id: table is mart.days, after_writing=False
    )
    with pytest.raises(Crash):
        mart.merge(*second_batch)
    assert mart.read().count() == 3
    mart.merge(*second_batch)
    mart.merge(*second_batch)

    actions = {
        day: row["merge_action"]
        for day, row in index_by_key(
            mart.read_with_actions("second"), "calendar_date"
        ).items()
    }
    assert actions == dict(
        zip(
            (date(2024, 3, day) for day in range(2, 6)),
            ["kept", "updated", "updated", "inserted"],
        )
    )
    rebuilt_df = tables.build_route_daily(dataset.trips)
    assert_same_rows(
        mart.read().select(rebuilt_df.columns),
        (row.values() for row in to_records(rebuilt_df)),
    )
    assert [
        spark.read.parquet(f"{version.path}/rows").count()
        for version in mart.days.folder.versions()
    ] == [3, 3]


@pytest.fixture
def parts_read(monkeypatch) -> dict[str, set[str]]:
    """Use ten IDs per partition and record the partitions read, keyed by table directory name."""
    monkeypatch.setattr(upserts, "IDS_PER_PART", 10)
    original_read = UpsertTable.read
    partitions_by_table = defaultdict(set)

    def spy_read(table, near=None):
        df = original_read(table, near)
        partitions_by_table[Path(table.folder.root).name].update(
            Path(path).parent.name for path in df.inputFiles()
        )
        return df

    monkeypatch.setattr(UpsertTable, "read", spy_read)
    return partitions_by_table


def test_single_event_merge_reads_one_partition_per_table(spark, tmp_path, parts_read):
    ids = range(1, 45)
    sources = {"vehicles": [make_vehicle(1)], "freight_orders": list(map(order, ids))}
    sources |= {
        "deliveries": list(map(delivery, ids)),
        "route_events": [make_event(n, n) for n in ids],
    }
    dataset = Dataset(make_table_reader(spark, sources))
    mart = RouteDayMart(spark, str(tmp_path))
    mart.merge(
        dataset.journeys,
        dataset.loaded("route_events").filter("event_id <> 25"),
        "history",
    )
    mart.merge(
        dataset.journeys.limit(0),
        dataset.loaded("route_events").filter("event_id = 25"),
        "late",
    )
    tables_read = ["journey_days", "journeys", "events", "route_days"]
    assert {
        name: len(partitions) for name, partitions in parts_read.items()
    } == dict.fromkeys(tables_read, 1)
    rebuilt_df = tables.build_route_daily(dataset.trips)
    assert_same_rows(
        mart.read().select(rebuilt_df.columns),
        (row.values() for row in to_records(rebuilt_df)),
    )


def test_micro_batch_reads_only_matching_delivery_partitions(
    spark, tmp_path, parts_read
):
    stream_df = read_parquet_stream(
        spark,
        write_landing_files(tmp_path / "landing", "route_events", [make_event(1, 25)]),
        "route_events",
    )
    deliveries = to_dataframe(spark, "deliveries", list(map(delivery, range(100))))
    orders = to_dataframe(spark, "freight_orders", list(map(order, range(100))))
    incidents.start_route_day_costs_stream(
        stream_df, deliveries, orders, str(tmp_path)
    ).awaitTermination()
    assert list(parts_read.values()) == [{"_part=2"}]
    assert incidents.get_route_day_costs_table(spark, str(tmp_path)).read().count() == 1
