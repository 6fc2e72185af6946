"""Entry points that build the marts and modelling tables from a directory of raw sources."""

from pyspark.sql import DataFrame, SparkSession

from fleetmart.marts import modeling, tables, trips
from fleetmart.marts.dataset import Dataset
from fleetmart.sources.parquet import read_table


def event_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned events into incident counts, delay minutes by type and cost per delivery."""
    return trips.aggregate_events(
        Dataset.from_folder(spark, data_dir).loaded("route_events")
    )


def event_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident cost per delivery from the raw feed. The total is null if any incident's cost is null."""
    return trips.aggregate_raw_event_costs(read_table(spark, data_dir, "route_events"))


def mart_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return punctuality, incidents, distance deviation and capacity utilization per trip."""
    return tables.build_delivery_performance(Dataset.from_folder(spark, data_dir).trips)


def mart_delivery_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, cost, profit and margin per trip. Null amounts are never treated as zero."""
    return tables.build_delivery_financial(Dataset.from_folder(spark, data_dir).trips)


def mart_route_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return service-level and financial metrics per route and business day."""
    return tables.build_route_daily(Dataset.from_folder(spark, data_dir).trips)


def mart_customer_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order, service-level and financial metrics per customer and business month, with undelivered orders."""
    dataset = Dataset.from_folder(spark, data_dir)
    return tables.build_customer_monthly(
        dataset.loaded("freight_orders"), dataset.trips
    )


def mart_vehicle_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage, breakdown and maintenance metrics per vehicle and business month."""
    return Dataset.from_folder(spark, data_dir).vehicle_months


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 company-wide baseline KPIs."""
    dataset = Dataset.from_folder(spark, data_dir)
    return tables.build_baseline_kpis(dataset.loaded("freight_orders"), dataset.trips)


def delivery_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome, exposure and control variables of each trip eligible for the statistical tests."""
    return modeling.build_delivery_features(
        Dataset.from_folder(spark, data_dir).model_trips
    )


def vehicle_month_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle-month panel with lagged preventive maintenance, used by the breakdown models."""
    dataset = Dataset.from_folder(spark, data_dir)
    return modeling.build_vehicle_month_panel(
        dataset.vehicle_months, dataset.loaded("vehicles")
    )
