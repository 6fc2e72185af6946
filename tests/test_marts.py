"""Tests for the business metrics, using trips with expected values that can be calculated by hand."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pytest import approx

from fleetmart.analysis import dashboards, distributions, fleet
from fleetmart.marts import tables
from fleetmart.marts.dataset import Dataset
from tests.builders import (
    delivery,
    make_event,
    hours_after_start,
    order,
    make_table_reader,
    make_vehicle,
    make_service_visit,
)
from tests.comparing import index_by_key, to_records


def make_dataset(
    spark, orders=(), deliveries=(), events=(), visits=(), vehicles=(make_vehicle(1),)
) -> Dataset:
    table_names = (
        "freight_orders",
        "deliveries",
        "route_events",
        "maintenance",
        "vehicles",
    )
    return Dataset(
        make_table_reader(
            spark,
            dict(
                zip(
                    table_names,
                    (orders, deliveries, events, visits, vehicles),
                    strict=True,
                )
            ),
        )
    )


def test_delay_counts_minute_boundaries(spark):
    promised_at = datetime(2024, 3, 5, 12, 0, 30)
    arrivals = [
        promised_at,
        promised_at + timedelta(seconds=29),
        promised_at + timedelta(seconds=30),
        None,
    ]
    dataset = make_dataset(
        spark,
        [order(1, promised_delivery_at=promised_at)],
        [
            delivery(delivery_id, order_id=1, actual_delivery_at=arrival)
            for delivery_id, arrival in enumerate(arrivals, 1)
        ]
        + [delivery(5, order_id=1, delivery_status="failed")],
    )
    actual_df = (
        tables.build_delivery_performance(dataset.trips)
        .orderBy("delivery_id")
        .select("is_on_time", "delay_minutes")
    )
    assert actual_df.collect() == [
        (True, 0),
        (False, 0),
        (False, 1),
        (None, 0),
        (None, None),
    ]


def test_events_are_aggregated_without_join_fanout(spark):
    events = [
        make_event(1, 1),
        make_event(1, 1),
        make_event(2, 1, event_type="breakdown", extra_cost="500.01"),
        make_event(3, 99),
    ]
    (trip,) = to_records(
        make_dataset(spark, [order(1)], [delivery(1, penalty_amount=100)], events).trips
    )
    assert (
        trip["event_count"],
        trip["traffic_delay_minutes"],
        trip["breakdown_event_count"],
    ) == (2, 10, 1)
    assert (trip["net_revenue"], trip["total_delivery_cost"]) == (
        900,
        Decimal("1050.01"),
    )
    assert (trip["delivery_profit"], trip["is_loss_making"]) == (
        Decimal("-150.01"),
        True,
    )


def test_margins_are_ratios_of_sums_over_complete_trips(spark):
    orders = [order(1), order(2, quoted_revenue=9000), order(3, quoted_revenue=10_000)]
    dataset = make_dataset(
        spark, orders, [delivery(1), delivery(2), delivery(3, fuel_cost=None)]
    )
    kpis = tables.build_baseline_kpis(
        dataset.loaded("freight_orders"), dataset.trips
    ).first()
    assert (kpis.total_net_revenue, kpis.group_margin_pct) == (10_000, 0.9)
    assert kpis.data_completeness_rate == approx(2 / 3)
    assert (
        dashboards.build_executive_dashboard(dataset.trips).first().group_margin_pct
        == 0.45
    )


def test_calendar_date_uses_moscow_time_regardless_of_session_time_zone(cluster_like):
    midnight = datetime(2024, 2, 29, 21)
    summer_midnight = datetime(2010, 6, 30, 20)
    departures = [midnight - timedelta(microseconds=1), midnight, summer_midnight]
    deliveries = [
        delivery(delivery_id, order_id=1, planned_departure_at=departure)
        for delivery_id, departure in enumerate(departures, 1)
    ]
    rows_by_date = index_by_key(
        tables.build_route_daily(
            make_dataset(cluster_like, [order(1)], deliveries).trips
        ),
        "calendar_date",
    )
    assert set(rows_by_date) == {date(2024, 2, 29), date(2024, 3, 1), date(2010, 7, 1)}


def test_overload_tolerance_boundaries_are_exact(spark):
    weights = {1: "1000.00", 2: "1000.01", 3: "1050.00", 4: "1050.01"}
    dataset = make_dataset(
        spark,
        [order(order_id, cargo_weight_kg=kg) for order_id, kg in weights.items()],
        [*map(delivery, weights)],
    )
    assert set(
        index_by_key(dataset.journeys.filter("operational_overload"), "delivery_id")
    ) == {2, 3}


def test_orders_are_counted_once_regardless_of_trip_count(spark):
    dataset = make_dataset(
        spark,
        [order(1, priority="express"), order(2)],
        [delivery(1), delivery(2, order_id=1)],
    )
    month = tables.build_customer_monthly(
        dataset.loaded("freight_orders"), dataset.trips
    ).first()
    assert (month.orders_count, month.deliveries_count, month.express_order_share) == (
        2,
        2,
        0.5,
    )


def test_last_service_is_latest_completed_at_or_before_departure(spark):
    visits = [
        make_service_visit(7, completed_at=hours_after_start(48)),
        make_service_visit(8, completed_at=hours_after_start(48)),
        make_service_visit(9, completed_at=hours_after_start(48.01)),
    ]
    dataset = make_dataset(
        spark, [order(1), order(2)], [delivery(1), delivery(2)], visits=visits
    )
    usage = index_by_key(
        fleet.compute_usage_since_service(
            dataset.journeys, dataset.loaded("maintenance")
        ),
        "delivery_id",
    )
    assert [usage[delivery_id]["last_maintenance_id"] for delivery_id in (1, 2)] == [
        None,
        8,
    ]
    assert (
        usage[2]["odometer_at_departure_km"],
        usage[2]["km_since_last_maintenance"],
    ) == (50_500, 50_500 - 49_008)


def test_downtime_splits_at_month_boundaries_and_merges_overlaps(spark):
    february_start = datetime(2024, 1, 31, 21)
    hour_offsets = [(-2, 3), (1, 5), (24 * 61, 24 * 61 + 1)]
    visits = [
        make_service_visit(
            maintenance_id,
            started_at=february_start + timedelta(hours=start),
            completed_at=february_start + timedelta(hours=end),
        )
        for maintenance_id, (start, end) in enumerate(hour_offsets, 1)
    ]
    dataset = make_dataset(
        spark,
        visits=visits,
        vehicles=[
            make_vehicle(1),
            make_vehicle(2),
            make_vehicle(3, service_status="retired"),
        ],
    )
    months = to_records(
        fleet.compute_monthly_downtime(
            dataset.loaded("maintenance"), dataset.loaded("vehicles")
        ).orderBy("calendar_month")
    )
    assert [month["downtime_hours"] for month in months] == [2, 5, 0, 1] + [0] * 8
    assert months[1]["maintenance_downtime_rate"] == approx(5 / (2 * 29 * 24))


def test_histogram_of_constant_profit_has_unit_range(spark):
    dataset = make_dataset(spark, [order(1), order(2)], [delivery(1), delivery(2)])
    bins = index_by_key(
        distributions.build_clipped_profit_histogram(dataset.trips), "bin_no"
    )
    assert (bins[0]["bin_low"], bins[34]["bin_high"], bins[17]["deliveries_count"]) == (
        499.5,
        500.5,
        2,
    )
