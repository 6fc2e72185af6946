"""Data quality checks on vehicle and driver timelines. No check collects a full history in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    choose_by_index,
    project,
)
from fleetmart.functions.text import quote
from fleetmart.functions.times import BUSY_UNTIL
from fleetmart.operators.components import connected_components
from fleetmart.operators.copies import deduplicate_with_counts
from fleetmart.operators.intervals import (
    count_overlaps,
    build_overlap_edges,
    overlap_join,
)
from fleetmart.operators.ordered import order_within_groups
from fleetmart.quality.findings import (
    ERROR,
    WARNING,
    as_findings,
    get_identity_columns,
    select_check_columns,
)
from fleetmart.sources.parquet import TableReader
from fleetmart.sources.schema import DELIVERIES, MAINTENANCE, VEHICLES

RESOURCES = ("vehicle_id", "driver_id")
_RESOURCE_KEYS = ["resource_no", "resource_id"]


def _get_busy_intervals(deliveries: DataFrame) -> DataFrame:
    departed = deliveries.filter("actual_departure_at IS NOT NULL")
    return project(
        departed,
        "delivery_id",
        *RESOURCES,
        starts_at="actual_departure_at",
        ends_at=BUSY_UNTIL,
    )


def _get_resource_bookings(deliveries: DataFrame) -> DataFrame:
    """Return one busy interval per departed delivery and resource (vehicle or driver)."""
    unpivot_expr = explode_variants(
        _RESOURCE_KEYS, [(str(index), column) for index, column in enumerate(RESOURCES)]
    )
    bookings = _get_busy_intervals(deliveries).selectExpr(
        "delivery_id", "starts_at", "ends_at", unpivot_expr
    )
    return bookings.filter("resource_id IS NOT NULL")


def falling_odometers(raw: TableReader) -> DataFrame:
    """Flag maintenance visits with a lower odometer reading than the vehicle's previous visit."""
    readings = select_check_columns(
        raw("maintenance"), "maintenance_id", "vehicle_id", "started_at", "odometer_km"
    )
    nulls_last = ", ".join(
        f"{column} IS NULL, {column}"
        for column in ("started_at", "maintenance_id", "odometer_km")
    )
    visits = add_columns(
        readings.filter("vehicle_id IS NOT NULL").distinct(),
        place=f"struct({nulls_last})",
    )
    with_previous = (
        order_within_groups(
            visits, ["vehicle_id"], ["place", *get_identity_columns(visits)]
        )
        .running(previous="max(place)")
        .rows
    )
    return as_findings(
        add_columns(with_previous, previous_odometer_km="previous.odometer_km").filter(
            "odometer_km < previous_odometer_km"
        ),
        MAINTENANCE,
        check_name="dq_odometer_sequence",
        column_name="odometer_km",
        issue_type="odometer_decrease",
        severity=ERROR,
    )


def _get_maintenance_intervals(raw: TableReader) -> DataFrame:
    """Return deduplicated maintenance intervals with their occurrence counts.

    A visit with no completion time has zero length, so it only overlaps trips that strictly contain it.
    """
    started_visits = raw("maintenance").filter("started_at IS NOT NULL")
    interval_exprs = (
        "started_at AS starts_at",
        "coalesce(completed_at, started_at) AS ends_at",
    )
    return deduplicate_with_counts(
        select_check_columns(
            started_visits, "maintenance_id", "vehicle_id", *interval_exprs
        )
    )


def _as_maintenance_findings(overlaps: DataFrame) -> DataFrame:
    return as_findings(
        overlaps,
        MAINTENANCE,
        check_name="dq_maintenance_overlap",
        column_name="started_at",
        issue_type="maintenance_delivery_overlap",
        severity=ERROR,
    )


def find_maintenance_overlap_pairs(raw: TableReader) -> DataFrame:
    """Flag every pair of a maintenance visit and a delivery that overlap in time for the same vehicle."""
    return _as_maintenance_findings(
        overlap_join(
            _get_busy_intervals(raw("deliveries")),
            _get_maintenance_intervals(raw),
            "vehicle_id",
        )
    )


def workshop_overlaps(raw: TableReader) -> DataFrame:
    """Return the findings of `find_maintenance_overlap_pairs` as counts per visit, without delivery IDs."""
    overlap_counts = count_overlaps(
        _get_maintenance_intervals(raw),
        _get_busy_intervals(raw("deliveries")),
        "vehicle_id",
    )
    return _as_maintenance_findings(
        overlap_counts.withColumn("occurrences", expr("occurrences * overlaps"))
    )


def unserviced_vehicles(raw: TableReader) -> DataFrame:
    """Flag vehicles, regardless of status, with no maintenance completed before the dataset's first requested pickup."""
    first_pickup = aggregate(
        raw("freight_orders"), [], at="min(requested_pickup_at)"
    ).scalar()
    completed = raw("maintenance").filter("maintenance_status = 'completed'")
    first_services = aggregate(
        completed, ["vehicle_id"], first_service_at="min(completed_at)"
    )
    vehicles = raw("vehicles").select("vehicle_id").dropna().distinct()
    with_first_service = vehicles.join(first_services, "vehicle_id", "left").withColumn(
        "observation_start", first_pickup
    )
    return as_findings(
        with_first_service.filter(
            "observation_start IS NOT NULL AND (first_service_at < observation_start) IS NOT TRUE"
        ),
        VEHICLES,
        check_name="dq_preperiod_maintenance",
        column_name="vehicle_id",
        issue_type="missing_preperiod_maintenance",
        severity=ERROR,
    )


def double_bookings(raw: TableReader) -> DataFrame:
    """Flag deliveries that depart while their vehicle or driver is still busy.

    Each finding references the prior delivery with the latest end time; ties go to the first in sort order.
    For duplicate rows, the first occurrence is compared with the preceding rows, and the remaining
    duplicates are also compared with that first occurrence.
    """
    rank_key = "struct(ends_at, ends_at - starts_at, delivery_id IS NOT NULL, ~delivery_id, delivery_id)"
    order_by = ["starts_at", "ends_at", asc_nulls_last("delivery_id")]
    ordered_bookings = order_within_groups(
        deduplicate_with_counts(_get_resource_bookings(raw("deliveries")), "copies"),
        _RESOURCE_KEYS,
        order_by,
    )
    with_prior = ordered_bookings.running(holder=f"max({rank_key})").rows.selectExpr(
        "*",
        explode_variants(
            ["prior", "occurrences"],
            [("holder", "1L"), (f"greatest(holder, {rank_key})", "copies - 1")],
        ),
    )
    overlaps = add_columns(
        with_prior.filter("occurrences > 0 AND starts_at < prior.ends_at"),
        column_name=choose_by_index("resource_no", map(quote, RESOURCES)),
        prior_delivery_id="prior.delivery_id",
        prior_end_at="prior.ends_at",
    )
    return as_findings(
        overlaps,
        DELIVERIES,
        check_name="dq_resource_overlap",
        issue_type="resource_overlap",
        severity=WARNING,
    )


def find_conflict_groups(loaded_deliveries: DataFrame) -> DataFrame:
    """Group deliveries into connected components linked by overlapping bookings of the same vehicle or driver."""
    bookings = _get_resource_bookings(loaded_deliveries).filter("ends_at > starts_at")
    components = connected_components(
        build_overlap_edges(bookings, _RESOURCE_KEYS, "delivery_id")
    )
    return project(
        components,
        delivery_id="node",
        group_id="component",
        group_size="component_size",
    )
