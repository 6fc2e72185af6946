"""Standalone data quality checks and profiles that run directly on a folder of raw sources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmart.functions.frames import union_all
from fleetmart.marts.dataset import Dataset
from fleetmart.quality import (
    consistency,
    constraints,
    keys,
    profiles,
    row_rules,
    timelines,
)
from fleetmart.quality.findings import explode_findings, aggregate_findings
from fleetmart.quality.row_rules import row_findings
from fleetmart.sources.parquet import table_reader
from fleetmart.sources.period import Period, observed_period
from fleetmart.sources.scratch import materialize


def dq_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize null, duplicate and non-positive primary keys in every source."""
    return keys.summarize_id_violations(table_reader(spark, data_dir))


def dq_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize null or blank values in required columns."""
    return aggregate_findings(
        row_findings(table_reader(spark, data_dir), row_rules.required_rules),
        "table_name",
        "column_name",
    )


def dq_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize values outside each categorical column's accepted set."""
    findings = row_findings(table_reader(spark, data_dir), row_rules.category_rules)
    return aggregate_findings(findings, "table_name", "column_name", "unknown_value")


def dq_numeric_ranges(
    spark: SparkSession, data_dir: str, as_of_year: int = row_rules.AS_OF_YEAR
) -> DataFrame:
    """Summarize out-of-range numbers. Impossible values are errors, and implausible values are warnings."""
    findings = row_findings(
        table_reader(spark, data_dir),
        partial(row_rules.range_rules, as_of_year=as_of_year),
    )
    return aggregate_findings(
        findings, "table_name", "column_name", "issue_type", "severity"
    )


def dq_chronology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose timestamps are out of order."""
    findings = row_findings(table_reader(spark, data_dir), row_rules.chronology_rules)
    return findings.select(
        "table_name", "record_id", "column_name", "first_at", "second_at"
    )


def dq_business_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows with duplicate business keys."""
    findings = keys.duplicate_business_keys(table_reader(spark, data_dir))
    return keys.aggregate_key_findings(findings, "duplicate_keys").withColumnRenamed(
        "column_name", "key_columns"
    )


def dq_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rows that reference nonexistent customers, routes, orders, drivers, vehicles or deliveries."""
    return keys.aggregate_key_findings(
        keys.orphans(table_reader(spark, data_dir)), "missing_parents"
    )


def dq_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries whose status is inconsistent with their order, their own fields or their incidents."""
    raw = table_reader(spark, data_dir)
    state_findings = row_findings(raw, row_rules.delivery_state_rules)
    findings = union_all(
        [
            consistency.contradicting_statuses(raw),
            state_findings,
            consistency.unexplained_failures(raw),
        ]
    )
    return explode_findings(
        findings,
        "record_id AS delivery_id",
        "issue_type",
        "severity",
        "delivery_status",
        "order_status",
    )


def dq_event_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents outside their delivery's time interval."""
    findings = consistency.events_outside_delivery(table_reader(spark, data_dir))
    return explode_findings(
        findings,
        "event_id",
        "delivery_id",
        "event_at",
        "event_end_at",
        "allowed_from",
        "allowed_until",
    )


def dq_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads above vehicle capacity, distinguishing tolerated overloads from impossible ones."""
    findings = consistency.overloads(table_reader(spark, data_dir))
    return explode_findings(
        findings,
        "delivery_id",
        "order_id",
        "vehicle_id",
        "capacity_utilization",
        "issue_type",
        "severity",
    )


def dq_breakdown_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breakdowns with no subsequent repair of the same vehicle."""
    findings = consistency.unrepaired_breakdowns(table_reader(spark, data_dir))
    return explode_findings(
        findings, "event_id", "delivery_id", "vehicle_id", "event_at"
    )


def dq_odometer_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maintenance visits with a lower odometer reading than the vehicle's previous visit."""
    findings = timelines.falling_odometers(table_reader(spark, data_dir))
    return findings.select(
        "maintenance_id",
        "vehicle_id",
        "started_at",
        "odometer_km",
        "previous_odometer_km",
    )


def dq_maintenance_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every overlap between a maintenance visit and a delivery of the same vehicle."""
    findings = timelines.find_maintenance_overlap_pairs(table_reader(spark, data_dir))
    return explode_findings(findings, "maintenance_id", "vehicle_id", "delivery_id")


def dq_preperiod_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with no completed service before the observation period."""
    return timelines.unserviced_vehicles(table_reader(spark, data_dir)).select(
        "vehicle_id", "observation_start"
    )


def dq_resource_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that start while their vehicle or driver is still assigned to an earlier delivery."""
    findings = timelines.double_bookings(table_reader(spark, data_dir))
    output_columns = (
        "column_name AS resource_name",
        "resource_id",
        "delivery_id",
        "prior_delivery_id",
        "prior_end_at",
    )
    return explode_findings(findings, *output_columns)


def assignment_conflict_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group double-booked deliveries that conflict directly or transitively and must be resolved together."""
    return timelines.find_conflict_groups(
        Dataset.from_folder(spark, data_dir).loaded("deliveries")
    )


def dq_model_constraints(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Find rows that violate other data model constraints, such as overlapping visits and orders without a delivery."""
    findings = constraints.find_constraint_violations(
        table_reader(spark, data_dir), period or observed_period(spark, data_dir)
    )
    return explode_findings(findings, "table_name", "record_id", "issue_type")


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null rate of required values per table, for delivered deliveries and overall."""
    return profiles.compute_completeness(table_reader(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact statistical profile of every source column."""
    raw = table_reader(spark, data_dir)
    return profiles.compute_exact_profile(raw, materialize(profiles.value_counts(raw)))


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of every source column to expose hot keys and defaults."""
    return profiles.get_top_values(profiles.value_counts(table_reader(spark, data_dir)))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single-pass approximate profile, for data too large for exact distinct counts and quantiles."""
    return profiles.compute_approx_profile(table_reader(spark, data_dir))
