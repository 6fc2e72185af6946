"""Descriptive reports computed directly from a directory of raw source tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.analysis import (
    breakdowns,
    conditions,
    dashboards,
    distributions,
    fleet,
    incidents,
    rankings,
    summaries,
)
from fleetmart.marts.dataset import Dataset
from fleetmart.operators.copies import loaded_rows
from fleetmart.sources.period import Period, observed_period
from fleetmart.sources.schema import FLEET_PERIODS


def calendar_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide service and profit metrics by business day and by month."""
    return summaries.summarize_by_period(Dataset.from_folder(spark, data_dir).trips)


def priority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare on-time performance, incidents and profit for express and standard orders."""
    return summaries.summarize_by_priority(Dataset.from_folder(spark, data_dir).trips)


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scorecard per route over the whole period."""
    dataset = Dataset.from_folder(spark, data_dir)
    return summaries.summarize_by_route(dataset.trips, dataset.loaded("routes"))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service and profit metrics by origin and by destination region, with sample size and margin of error."""
    dataset = Dataset.from_folder(spark, data_dir)
    return summaries.summarize_by_region(dataset.trips, dataset.loaded("routes"))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one scorecard per customer, with a sample size band."""
    dataset = Dataset.from_folder(spark, data_dir)
    return summaries.summarize_by_customer(
        dataset.trips, dataset.loaded("freight_orders"), dataset.loaded("customers")
    )


def driver_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time rate, failure rate and profit margin per driver, with sample size and margin of error."""
    dataset = Dataset.from_folder(spark, data_dir)
    return summaries.summarize_by_driver(dataset.trips, dataset.loaded("drivers"))


def profitability_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loss rate and margin by priority, customer segment, breakdown and overload."""
    dataset = Dataset.from_folder(spark, data_dir)
    return summaries.summarize_profitability_by_segment(
        dataset.trips, dataset.loaded("customers")
    )


def route_unit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per kilometre, cycle time, and detour, failure and breakdown rates per route and vehicle type."""
    return summaries.compute_unit_metrics(Dataset.from_folder(spark, data_dir).trips)


def operating_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lateness, cost and margin by weekday, season, cargo type, load and detour."""
    return conditions.summarize_by_condition(Dataset.from_folder(spark, data_dir).trips)


def express_profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare express and standard trips on the same routes to show if the surcharge covers penalties and costs."""
    return conditions.compare_express_to_standard(
        Dataset.from_folder(spark, data_dir).trips
    )


def event_comparisons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lateness and profit for trips with and without each incident type."""
    return incidents.compare_incident_impact(Dataset.from_folder(spark, data_dir).trips)


def event_type_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency, cost and duration of each incident type."""
    return incidents.summarize_costs_by_event_type(
        Dataset.from_folder(spark, data_dir).loaded("route_events")
    )


def event_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each delay is attributable to recorded incidents, and the dominant incident type."""
    dataset = Dataset.from_folder(spark, data_dir)
    return incidents.attribute_delays(dataset.journeys, dataset.loaded("route_events"))


def vehicle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reliability scorecard per vehicle, with exposure-weighted rates."""
    dataset = Dataset.from_folder(spark, data_dir)
    return fleet.summarize_by_vehicle(
        dataset.vehicle_months,
        dataset.loaded("vehicles"),
        observed_period(spark, data_dir).start.year,
    )


def fleet_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breakdown rates and maintenance metrics by vehicle type and by age band."""
    return fleet.summarize_by_cohort(vehicle_summary(spark, data_dir))


def since_last_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days and kilometres since the vehicle's last completed maintenance, as of each trip's start."""
    dataset = Dataset.from_folder(spark, data_dir)
    return fleet.compute_usage_since_service(
        dataset.journeys, dataset.loaded("maintenance")
    )


def breakdowns_by_service_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breakdown rates per kilometre and per hour by time since the last maintenance."""
    dataset = Dataset.from_folder(spark, data_dir)
    return fleet.compute_breakdown_rates_by_service_age(
        dataset.trips, dataset.loaded("maintenance")
    )


def breakdown_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each breakdown to the subsequent repair and return the hours until the repair started and ended."""
    dataset = Dataset.from_folder(spark, data_dir)
    trip_breakdowns = breakdowns.get_trip_breakdowns(
        dataset.journeys, dataset.classified_events
    )
    return breakdowns.compute_recovery_times(
        trip_breakdowns, dataset.loaded("maintenance")
    )


def breakdown_survival(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Estimate breakdown-free survival after maintenance by vehicle type, within the observation period."""
    dataset = Dataset.from_folder(spark, data_dir)
    period = period or observed_period(spark, data_dir)
    trip_breakdowns = breakdowns.get_trip_breakdowns(
        dataset.journeys, dataset.classified_events
    )
    return breakdowns.estimate_survival_after_service(
        trip_breakdowns,
        dataset.loaded("maintenance"),
        dataset.loaded("vehicles"),
        period,
    )


def maintenance_downtime_rate(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the share of available fleet hours lost to maintenance per business month of the observation period."""
    dataset = Dataset.from_folder(spark, data_dir)
    period = period or observed_period(spark, data_dir)
    return fleet.compute_monthly_downtime(
        dataset.loaded("maintenance"), dataset.loaded("vehicles"), period
    )


def registered_fleet_downtime(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the monthly downtime rate, counting only the days each vehicle is in the fleet register."""
    dataset = Dataset.from_folder(spark, data_dir)
    period = period or observed_period(spark, data_dir)
    fleet_periods = loaded_rows(dataset.raw("fleet_periods"), FLEET_PERIODS)
    return fleet.compute_registered_monthly_downtime(
        dataset.loaded("maintenance"), fleet_periods, dataset.loaded("vehicles"), period
    )


def profitability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip-level IDs and financial metrics for distribution charts."""
    return distributions.select_trip_profitability(
        Dataset.from_folder(spark, data_dir).trips
    )


def profit_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of trip profit, with outliers clipped and counted."""
    return distributions.build_clipped_profit_histogram(
        Dataset.from_folder(spark, data_dir).trips
    )


def loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Pareto curves of losses by route and by customer."""
    return distributions.compute_loss_pareto(Dataset.from_folder(spark, data_dir).trips)


def departure_delay_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late arrival rate by departure delay decile."""
    return distributions.compute_lateness_by_departure_decile(
        Dataset.from_folder(spark, data_dir).journeys
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate delay quantiles and affected customer counts per route and month."""
    return distributions.estimate_delay_quantiles(
        Dataset.from_folder(spark, data_dir).journeys
    )


def dash_executive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI cards for the executive dashboard."""
    return dashboards.build_executive_dashboard(
        Dataset.from_folder(spark, data_dir).trips
    )


def dash_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time performance and incident counts by route and priority."""
    return dashboards.build_reliability_dashboard(
        Dataset.from_folder(spark, data_dir).trips
    )


def dash_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit and losses by customer and route."""
    return dashboards.profitability(Dataset.from_folder(spark, data_dir).trips)


def dash_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all vehicle-month rows, ranked by breakdowns."""
    dataset = Dataset.from_folder(spark, data_dir)
    return dashboards.build_fleet_dashboard(
        dataset.vehicle_months, dataset.loaded("vehicles")
    )


def dash_kpi_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary KPI and guardrail metric for each of the six management initiatives."""
    dataset = Dataset.from_folder(spark, data_dir)
    return dashboards.compute_initiative_kpis(
        dataset.trips, dataset.loaded("maintenance")
    )


def route_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten worst routes by losses, margin, on-time rate, p90 delay and breakdowns."""
    return rankings.build_rankings(
        route_summary(spark, data_dir), "route_id", rankings.get_route_ranking_specs()
    )


def customer_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer rankings for losses, low margin, high express share and small sample size."""
    return rankings.build_rankings(
        customer_summary(spark, data_dir),
        "customer_id",
        rankings.get_customer_ranking_specs(),
    )


def vehicle_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vehicles by breakdown count and by breakdowns per 10,000 km."""
    return rankings.build_rankings(
        vehicle_summary(spark, data_dir),
        "vehicle_id",
        rankings.get_vehicle_ranking_specs(),
    )
