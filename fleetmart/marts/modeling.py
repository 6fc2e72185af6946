"""Input tables for the statistical tests: delivery features and the vehicle-month panel."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import add_columns, project
from fleetmart.functions.text import is_one_of
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.schema import CUSTOMERS, FREIGHT_ORDERS, ROUTES, VEHICLES

_VEHICLE_TYPE = VEHICLES.field("vehicle_type")
_MODELLED_CATEGORIES = (
    FREIGHT_ORDERS.field("priority"),
    FREIGHT_ORDERS.field("cargo_type"),
    _VEHICLE_TYPE,
    CUSTOMERS.field("customer_segment"),
    ROUTES.field("route_class"),
)


def model_trips(trips: DataFrame, customers: DataFrame, routes: DataFrame) -> DataFrame:
    """Return trips with a matching customer and route and valid categorical values.

    Filtering on accepted values prevents typos from becoming model terms.
    """
    with_customer = lookup_join(
        trips, customers.select("customer_id", "customer_segment"), "customer_id"
    )
    with_route = lookup_join(
        with_customer, routes.select("route_id", "route_class"), "route_id"
    )
    category_filter = " AND ".join(
        is_one_of(field.name, field.accepted) for field in _MODELLED_CATEGORIES
    )
    return add_columns(
        with_route.filter(category_filter),
        distance_planned_1000km="double(distance_planned_km) / 1000",
    )


def build_delivery_features(eligible_trips: DataFrame) -> DataFrame:
    """Select the outcome, exposure and control variables from the output of `model_trips`."""
    return eligible_trips.selectExpr(
        "delivery_id",
        "customer_id",
        "route_id",
        "vehicle_id",
        "priority",
        "cargo_type",
        "delivery_status",
        "is_on_time",
        "is_late",
        "distance_planned_km",
        "distance_planned_1000km",
        "has_loading_delay",
        "loading_delay_minutes",
        "has_traffic",
        "has_weather",
        "has_breakdown",
        "has_route_deviation",
        "operational_overload",
        "financial_data_complete",
        "is_loss_making",
        "delivery_profit",
        "net_revenue",
        "customer_segment",
        "route_class",
        "vehicle_type",
        "int(manufacture_year) AS manufacture_year",
        "calendar_month",
    )


def build_vehicle_month_panel(
    vehicle_months: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Build the vehicle-month panel for known vehicles, with lagged preventive maintenance.

    The lag uses the vehicle's previous row, which may be several months earlier: calendar gaps are not filled.
    A vehicle has one row per month, so window partitions stay small regardless of trip count.
    """
    vehicle_attributes = vehicles.select(
        "vehicle_id", "vehicle_type", "manufacture_year"
    )
    return project(
        vehicle_months.join(vehicle_attributes, "vehicle_id"),
        "vehicle_id",
        "calendar_month",
        "breakdown_count",
        "actual_distance_km",
        "trip_hours",
        "scheduled_maintenance_events",
        "repair_events",
        "vehicle_type",
        vehicle_age_years="year(calendar_month) - manufacture_year",
        lag_scheduled_maintenance_events=(
            "lag(scheduled_maintenance_events, 1, 0) OVER (PARTITION BY vehicle_id ORDER BY calendar_month)"
        ),
        had_scheduled_maintenance_previous_month="int(lag_scheduled_maintenance_events > 0)",
    )


def model_months(panel: DataFrame) -> DataFrame:
    """Keep vehicle months with positive distance and trip hours and an accepted vehicle type."""
    type_filter = is_one_of(_VEHICLE_TYPE.name, _VEHICLE_TYPE.accepted)
    eligible_months = panel.filter(
        f"actual_distance_km > 0 AND trip_hours > 0 AND {type_filter}"
    )
    return add_columns(
        eligible_months, serviced_before="had_scheduled_maintenance_previous_month = 1"
    )
