"""Tests for the analysis functions, using small trip datasets with hand-computed expected results."""

from datetime import date, datetime
from math import sqrt

from pytest import approx

from fleetmart.analysis import breakdowns, conditions, fleet
from fleetmart.marts.dataset import Dataset
from fleetmart.sources.period import Period
from tests.builders import (
    to_dataframe,
    delivery,
    make_event,
    hours_after_start,
    order,
    make_table_reader,
    make_vehicle,
    make_service_visit,
)
from tests.comparing import assert_same_rows, index_by_key


def make_dataset(spark, orders, deliveries, events=(), visits=()) -> Dataset:
    tables = {
        "freight_orders": orders,
        "deliveries": deliveries,
        "route_events": events,
        "maintenance": visits,
    }
    return Dataset(make_table_reader(spark, tables | {"vehicles": [make_vehicle(1)]}))


def test_condition_summary_groups_by_weekday_load_and_detour(spark):
    orders = [
        order(1, cargo_weight_kg=500),
        order(2, cargo_weight_kg=1050),
        order(8, cargo_weight_kg=1051),
    ]
    trips = [
        delivery(n, distance_actual_km=km)
        for n, km in {1: 550, 2: 625, 8: None}.items()
    ]
    trips[0]["actual_delivery_at"] = hours_after_start(35)
    dataset = make_dataset(
        spark, orders, trips, [make_event(1, 2, event_type="breakdown", extra_cost=125)]
    )
    actual = index_by_key(
        conditions.summarize_by_condition(dataset.trips), "dimension", "condition"
    )
    first_trip_metrics = [1, 1, 60, 0, 500 / 550, 0.5]
    second_trip_metrics = [1, 0, None, 1, 1, 0.375]
    overall_metrics = [3, 1 / 3, 60, 1 / 3, 1125 / 1175, 1375 / 3000]
    assert {key: approx(list(row.values())[2:]) for key, row in actual.items()} == {
        ("weekday", "sat"): [2, 0.5, 60, 0, 500 / 550, 0.5],
        ("weekday", "sun"): second_trip_metrics,
        ("season", "spring"): overall_metrics,
        ("cargo_type", "general"): overall_metrics,
        ("load", "up_to_half"): first_trip_metrics,
        ("load", "tolerated_overload"): second_trip_metrics,
        ("load", "beyond_tolerance"): [1, 0, None, 0, None, 0.5],
        ("detour", "without"): first_trip_metrics,
        ("detour", "with"): second_trip_metrics,
    }


def test_express_comparison_weights_standard_trips_by_express_route_mix(spark):
    quotes = [
        (1, "express", 1300),
        (1, "express", 1500),
        (1, "standard", 1000),
        (2, "express", 2600),
    ]
    quotes += [(2, "standard", 2000), (2, "standard", 3000), (3, "express", 9999)]
    orders = [
        order(n, route_id=route, priority=priority, quoted_revenue=price)
        for n, (route, priority, price) in enumerate(quotes)
    ]
    trips_df = make_dataset(
        spark, orders, [delivery(n, penalty_amount=90 * (n == 0)) for n in range(7)]
    ).trips
    actual = {
        component: metrics
        for component, *metrics in conditions.compare_express_to_standard(
            trips_df
        ).collect()
    }
    assert actual["quoted_revenue"] == [3, 1800, 1500, 300]
    assert actual["penalty_amount"] == [3, 30, 0, -30]
    assert sum(metrics[-1] for metrics in actual.values()) == 270


def test_recovery_and_survival_handle_simultaneous_events(spark):
    events = [
        make_event(n, 1, event_type="breakdown", event_at=hours_after_start(hour))
        for n, hour in enumerate([48, 50, 2000])
    ]
    visit_intervals = [
        (-1, 0, "scheduled"),
        (48, 48, "repair"),
        (48, 47, "repair"),
        (100, 100, "scheduled"),
    ]
    visits = [
        make_service_visit(
            n,
            started_at=hours_after_start(start),
            completed_at=hours_after_start(end),
            maintenance_type=visit_type,
        )
        for n, (start, end, visit_type) in enumerate(visit_intervals)
    ]
    dataset = make_dataset(spark, [order(1)], [delivery(1)], events, visits)
    breakdowns_df = breakdowns.get_trip_breakdowns(
        dataset.journeys, dataset.classified_events
    )
    maintenance_df = dataset.loaded("maintenance")
    recovery_df = breakdowns.compute_recovery_times(breakdowns_df, maintenance_df).drop(
        "delivery_id", "vehicle_id", "route_id", "event_at"
    )
    assert_same_rows(
        recovery_df,
        [(0, 1, 1, 0.0, 0.0), (1, None, None, None, None), (2, None, None, None, None)],
    )

    # Four at-risk intervals: two end in breakdowns (1h and 2h), one is censored by a service (47h),
    # and one is censored at the end of March.
    survival_df = breakdowns.estimate_survival_after_service(
        breakdowns_df,
        maintenance_df,
        dataset.loaded("vehicles"),
        Period(date(2024, 3, 1), 1),
    )
    assert_same_rows(survival_df, [("truck", 1, 4, 2, 0.5, 0.5 * sqrt(2 / 8))])


def test_downtime_is_clipped_to_period_and_registration_dates(spark):
    visits_df = to_dataframe(
        spark,
        "maintenance",
        [
            make_service_visit(
                1,
                started_at=datetime(2024, 4, 9, 21),
                completed_at=hours_after_start(9000),
            )
        ],
    )
    vehicles_df = to_dataframe(spark, "vehicles", [make_vehicle(1), make_vehicle(2)])
    period = Period(date(2024, 3, 11), 1)
    march, april = date(2024, 3, 1), date(2024, 4, 1)
    expected = [(march, 2, 0, 0.0, 1008.0, 0.0), (april, 2, 1, 24.0, 480.0, 0.05)]
    assert_same_rows(
        fleet.compute_monthly_downtime(visits_df, vehicles_df, period), expected
    )

    fleet_periods = [
        (1, date(2024, 4, 7), None),
        (1, date(2024, 4, 6), date(2024, 4, 9)),
        (2, april, march),
    ]
    rows = [
        dict(zip(("period_id", "vehicle_id", "entered_on", "left_on"), (n, *row)))
        for n, row in enumerate(fleet_periods)
    ]
    downtime_df = fleet.compute_registered_monthly_downtime(
        visits_df, to_dataframe(spark, "fleet_periods", rows), vehicles_df, period
    )
    assert_same_rows(downtime_df, [(april, 1, 1, 24.0, 120.0, 0.2)])
