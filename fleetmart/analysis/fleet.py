"""Vehicle and cohort reliability, usage since last service, and maintenance downtime."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    project,
    union_all,
)
from fleetmart.functions.numbers import (
    cast_amount,
    positive_or_null,
    safe_divide,
    total,
)
from fleetmart.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    business_month,
    micros_between,
    start_of_business_day,
)
from fleetmart.marts.measures import breakdown_rates, summarize
from fleetmart.operators.intervals import overlap_join, trim_overlaps
from fleetmart.operators.joins import lookup_join
from fleetmart.operators.ordered import order_within_groups
from fleetmart.sources.period import Period
from fleetmart.sources.scratch import materialize

SERVICE_AGE_BAND_DAYS = 30

_AGE_BAND = """
    CASE WHEN vehicle_age_years >= 8 THEN '8+ years'
         WHEN vehicle_age_years >= 4 THEN '4–7 years'
         WHEN vehicle_age_years >= 0 THEN '0–3 years' END"""
_EXPOSURE_AGGS = {
    "actual_distance_km": total("actual_distance_km"),
    "trip_hours": "sum(trip_hours)",
    "breakdown_count": "sum(breakdown_count)",
}
_BREAKDOWN_RATE_AGGS = breakdown_rates(
    "sum(breakdown_count)", "sum(actual_distance_km)", "sum(trip_hours)"
)
_MAINTENANCE_AGGS = {
    "maintenance_cost": total("maintenance_cost"),
    "downtime_hours": total("downtime_hours"),
}


def summarize_by_vehicle(
    vehicle_months: DataFrame, vehicles: DataFrame, observation_year: int
) -> DataFrame:
    """Roll up monthly metrics into one scorecard per known vehicle with data. Means are weighted by trip count."""
    metrics = aggregate(
        vehicle_months,
        ["vehicle_id"],
        deliveries_count="sum(deliveries_count)",
        delivered_count="sum(delivered_count)",
        **_EXPOSURE_AGGS,
        breakdown_deliveries="sum(breakdown_deliveries)",
        **_BREAKDOWN_RATE_AGGS,
        maintenance_events="sum(maintenance_events)",
        scheduled_maintenance_events="sum(scheduled_maintenance_events)",
        repair_events="sum(repair_events)",
        **_MAINTENANCE_AGGS,
        average_capacity_utilization=safe_divide(
            "sum(average_capacity_utilization * deliveries_count)",
            "sum(deliveries_count)",
        ),
        late_delivery_rate=safe_divide(
            "sum(rint(late_delivery_rate * delivered_count))", "sum(delivered_count)"
        ),
    )
    age = f"{observation_year} - manufacture_year"
    fleet = project(
        vehicles, "vehicle_id", "vehicle_code", "vehicle_type", vehicle_age_years=age
    )
    return fleet.join(metrics, "vehicle_id")


def summarize_by_cohort(scorecards: DataFrame) -> DataFrame:
    """Aggregate vehicle scorecards by vehicle type and by age band. Age bands exclude negative ages."""
    unpivot_expr = explode_variants(
        ["dimension", "cohort"],
        [("'vehicle_type'", "vehicle_type"), ("'age_band'", _AGE_BAND)],
    )
    return aggregate(
        scorecards.selectExpr("*", unpivot_expr).filter("cohort IS NOT NULL"),
        ["dimension", "cohort"],
        vehicles_count="count(*)",
        deliveries_count="sum(deliveries_count)",
        **_EXPOSURE_AGGS,
        **_BREAKDOWN_RATE_AGGS,
        maintenance_events="sum(maintenance_events)",
        **_MAINTENANCE_AGGS,
    )


def _with_last_service(
    departures: DataFrame, maintenance: DataFrame, **running_aggs: str
) -> DataFrame:
    """Add the vehicle's latest completed service (`last_service`) and any `running_aggs` to each departure.

    This as-of join unions services and departures into one timeline per vehicle to avoid a range join.
    A service completed exactly at departure time is ordered before the departure.
    """
    services = project(
        maintenance.filter(
            "maintenance_status = 'completed' AND completed_at IS NOT NULL"
        ),
        "vehicle_id",
        happened_at="completed_at",
        is_departure="false",
        record_id="maintenance_id",
        service="struct(completed_at, maintenance_id, odometer_km)",
    )
    departures = add_columns(
        departures,
        happened_at="planned_departure_at",
        is_departure="true",
        record_id="delivery_id",
    )
    timeline = order_within_groups(
        union_all([departures, services]),
        ["vehicle_id"],
        ["happened_at", "is_departure", "record_id"],
    )
    matched = timeline.running(last_service="max(service)", **running_aggs).rows.filter(
        "is_departure"
    )
    return add_columns(
        matched,
        micros_since_service=micros_between(
            "last_service.completed_at", "planned_departure_at"
        ),
    )


def compute_usage_since_service(
    journeys: DataFrame, maintenance: DataFrame
) -> DataFrame:
    """Compute days and kilometres since the vehicle's last completed maintenance for each trip.

    The odometer value is the vehicle's initial reading plus the positive distances of its earlier trips.
    """
    departures = journeys.select(
        "delivery_id",
        "vehicle_id",
        "planned_departure_at",
        "distance_actual_km",
        "odometer_at_observation_start_km",
    )
    return project(
        _with_last_service(
            departures,
            maintenance,
            driven_km=f"sum({positive_or_null('distance_actual_km')})",
        ),
        "delivery_id",
        "vehicle_id",
        last_maintenance_id="last_service.maintenance_id",
        days_since_last_maintenance=f"micros_since_service / {MICROS_PER_DAY}",
        odometer_at_departure_km=cast_amount(
            "odometer_at_observation_start_km + driven_km"
        ),
        km_since_last_maintenance=cast_amount(
            "odometer_at_departure_km - last_service.odometer_km"
        ),
    )


def compute_breakdown_rates_by_service_age(
    trips: DataFrame, maintenance: DataFrame, band_days: int = SERVICE_AGE_BAND_DAYS
) -> DataFrame:
    """Compute breakdown rates by band of days since last maintenance. Band -1 means no prior maintenance.

    Only includes trips with a known distance and duration, so breakdowns and exposure come from the same trips.
    """
    exposure_cols = (
        "is_delivered",
        "distance_actual_km",
        "cycle_minutes",
        "breakdown_event_count",
    )
    valid_trips = trips.filter(
        "is_delivered AND distance_actual_km > 0 AND cycle_minutes > 0"
    )
    departures = valid_trips.select(
        "delivery_id", "vehicle_id", "planned_departure_at", *exposure_cols
    )
    banded = add_columns(
        _with_last_service(departures, maintenance),
        from_days=f"coalesce(int(micros_since_service DIV {band_days * MICROS_PER_DAY}) * {band_days}, -1)",
    )
    band_totals = summarize(
        banded,
        ["from_days"],
        "deliveries_count",
        "breakdown_count",
        "actual_distance_km",
        "trip_hours",
    )
    return add_columns(
        band_totals,
        **breakdown_rates("breakdown_count", "actual_distance_km", "trip_hours"),
    )


def _split_by_month(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per business month it overlaps, adding the month's start and end."""
    first_month = business_month("starts_at")
    last_month = business_month("(ends_at - INTERVAL 1 MICROSECOND)")
    months = add_columns(
        intervals,
        calendar_month=f"explode(sequence({first_month}, {last_month}, INTERVAL 1 MONTH))",
    )
    return add_columns(
        months,
        month_starts_at=start_of_business_day("calendar_month"),
        month_ends_at=start_of_business_day("add_months(calendar_month, 1)"),
    )


def _within(intervals: DataFrame, period: Period) -> DataFrame:
    """Clip intervals to the period and drop empty ones."""
    bounds = {
        "starts_at": f"greatest(starts_at, {period.starts_at})",
        "ends_at": f"least(ends_at, {period.ends_at})",
    }
    return project(intervals, "* EXCEPT (starts_at, ends_at)", **bounds).filter(
        "starts_at < ends_at"
    )


def _sum_hours_by_month(
    intervals: DataFrame, vehicle_count_col: str, hours_col: str
) -> DataFrame:
    """Count distinct vehicles and sum interval hours per business month, using the given output column names."""
    overlap_micros = micros_between(
        "greatest(starts_at, month_starts_at)", "least(ends_at, month_ends_at)"
    )
    total_hours = safe_divide(
        f"sum(CAST({overlap_micros} AS DECIMAL(18,0)))", str(MICROS_PER_HOUR)
    )
    aggs = {vehicle_count_col: "count(DISTINCT vehicle_id)", hours_col: total_hours}
    return aggregate(_split_by_month(intervals), ["calendar_month"], **aggs)


def _merge_downtime_intervals(maintenance: DataFrame, period: Period) -> DataFrame:
    """Return non-overlapping downtime intervals per vehicle, excluding cancelled and unfinished maintenance."""
    finished = maintenance.filter(
        "maintenance_status <> 'cancelled' AND completed_at > started_at"
    )
    intervals = project(
        finished,
        "vehicle_id",
        "maintenance_id",
        starts_at="started_at",
        ends_at="completed_at",
    )
    return trim_overlaps(_within(intervals, period), ["vehicle_id"], "maintenance_id")


def _compute_downtime_rates(
    availability: DataFrame, downtime_intervals: DataFrame
) -> DataFrame:
    monthly_downtime = _sum_hours_by_month(
        downtime_intervals, "serviced_vehicles", "downtime_hours"
    )
    return project(
        availability.join(monthly_downtime, "calendar_month", "left").fillna(
            0, ["serviced_vehicles", "downtime_hours"]
        ),
        *(
            "calendar_month",
            "fleet_vehicles",
            "serviced_vehicles",
            "downtime_hours",
            "available_hours",
        ),
        maintenance_downtime_rate=safe_divide("downtime_hours", "available_hours"),
    )


def compute_monthly_downtime(
    maintenance: DataFrame, vehicles: DataFrame, period: Period = Period()
) -> DataFrame:
    """Compute the share of fleet hours spent in maintenance per business month of the observation period.

    All non-retired vehicles are assumed available 24/7. Downtime runs from maintenance start to completion.
    It is split at month boundaries and overlaps are counted once, so the rate never exceeds 1.
    """
    fleet = vehicles.filter("service_status <> 'retired'").select("vehicle_id")
    fleet_totals = aggregate(
        fleet,
        [],
        fleet_vehicles="count(*)",
        starts_at=period.starts_at,
        ends_at=period.ends_at,
    )
    overlap_micros = micros_between(
        "greatest(starts_at, month_starts_at)", "least(ends_at, month_ends_at)"
    )
    availability = add_columns(
        _split_by_month(fleet_totals),
        available_hours=f"{overlap_micros} / {MICROS_PER_HOUR} * fleet_vehicles",
    )
    return _compute_downtime_rates(
        availability,
        _merge_downtime_intervals(
            lookup_join(maintenance, fleet, "vehicle_id"), period
        ),
    )


def compute_registered_monthly_downtime(
    maintenance: DataFrame,
    fleet_periods: DataFrame,
    vehicles: DataFrame,
    period: Period = Period(),
) -> DataFrame:
    """Compute the monthly downtime rate over the business days each known vehicle is in the fleet register.

    Overlapping registrations are counted once, and downtime outside them is excluded.
    Months with no registered vehicles are omitted.
    """
    registrations = project(
        lookup_join(fleet_periods, vehicles.select("vehicle_id"), "vehicle_id"),
        *("vehicle_id", "period_id"),
        starts_at=start_of_business_day("entered_on"),
        ends_at=start_of_business_day("left_on"),
    )
    registered_intervals = materialize(
        trim_overlaps(_within(registrations, period), ["vehicle_id"], "period_id")
    )
    downtime = materialize(
        add_columns(
            _merge_downtime_intervals(maintenance, period),
            came_at="starts_at",
            went_at="ends_at",
        )
    )
    overlaps = overlap_join(
        downtime,
        add_columns(registered_intervals, entered_at="starts_at", left_at="ends_at"),
        "vehicle_id",
    )
    intersections = project(
        overlaps,
        "vehicle_id",
        starts_at="greatest(came_at, entered_at)",
        ends_at="least(went_at, left_at)",
    )
    return _compute_downtime_rates(
        _sum_hours_by_month(registered_intervals, "fleet_vehicles", "available_hours"),
        intersections,
    )
