"""Tests for the data quality report and quarantine jobs, using valid sources with one injected defect of each type."""

import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from fleetmart import cli
from fleetmart.plans import quality
from fleetmart.plans.quality import (
    valid_rows_reader,
    quality_issues,
    quality_run,
    quarantine_split,
)
from fleetmart.quality import keys
from fleetmart.quality.findings import SEVERITIES
from fleetmart.sources.parquet import read_table
from fleetmart.sources.schema import SOURCES
from tests.builders import (
    to_arrow_table,
    make_valid_tables,
    make_customer,
    delivery,
    make_driver,
    make_event,
    hours_after_start,
    order,
    make_vehicle,
    make_service_visit,
    write_tables,
)
from tests.comparing import (
    assert_same_rows,
    index_by_key,
    get_current_output_path,
    read_report,
    to_records,
)


def make_tables_with_extra_rows(**extra_rows: list[dict]) -> dict[str, list[dict]]:
    return {
        name: base_rows + extra_rows.get(name, [])
        for name, base_rows in make_valid_tables().items()
    }


def test_clean_sources_pass(spark, clean_dir, tmp_path):
    assert quality_run(spark, clean_dir, str(tmp_path)).isEmpty()
    summary = json.loads(
        (get_current_output_path(spark, tmp_path) / "summary.json").read_text()
    )
    assert summary["status"] == "passed"
    assert (
        summary["row_counts"]["deliveries"],
        summary["completeness"]["overall"],
    ) == (3, 1)
    profile = read_report(spark, tmp_path, "column_profiles").set_index("column_name")
    assert (
        len(profile),
        profile.data_type["extra_cost"],
        profile.null_share["notes_code"],
    ) == (81, "decimal(14,2)", 1)


def test_each_defect_triggers_only_expected_issues(spark, tmp_path):
    tables = make_tables_with_extra_rows(
        customers=[
            make_customer(3, industry=" "),
            make_customer(4, customer_name="Shipper 2"),
            make_customer(-5),
        ],
        drivers=[make_driver(2, license_class="CE"), make_driver(3, driver_id=None)],
        vehicles=[make_vehicle(2, manufacture_year=2026)],
        freight_orders=[
            order(4, cargo_weight_kg=1051),
            order(5, created_at=hours_after_start(999)),
            order(6, route_id=9),
            order(7),
        ],
        deliveries=[
            delivery(4, toll_cost=5_000_001),
            delivery(5, delivery_status="failed"),
            delivery(
                7,
                delivery_status="in_transit",
                actual_departure_at=hours_after_start(97),
                actual_delivery_at=None,
            ),
        ],
        route_events=[
            make_event(3, 1, event_at=hours_after_start(0)),
            make_event(4, 4, event_type="breakdown"),
        ],
        maintenance=[
            make_service_visit(2, odometer_km=1),
            make_service_visit(
                3, started_at=hours_after_start(25), completed_at=hours_after_start(26)
            ),
        ],
    )
    quality_run(spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out"))
    issues = read_report(spark, tmp_path / "out", "issues")
    assert dict(
        zip(issues.check_id, map(json.loads, issues.sample_ids), strict=True)
    ) == {
        "invalid_status_pair.deliveries.delivery_status": [7],
        "missing_primary_key.drivers.driver_id": [],
        "missing_required_value.drivers.driver_id": [],
        "missing_required_value.customers.industry": [3],
        "duplicate_business_key.customers.customer_name": [2, 4],
        "non_positive_primary_key.customers.customer_id": [-5],
        "unknown_category.drivers.license_class": [2],
        "invalid_numeric_value.vehicles.manufacture_year": [2],
        "missing_preperiod_maintenance.vehicles.vehicle_id": [2],
        "artificial_overload.freight_orders.cargo_weight_kg": [4],
        "chronology_violation.freight_orders.requested_pickup_at": [5],
        "orphan_foreign_key.freight_orders.route_id": [6],
        "status_completion_conflict.deliveries.delivery_status": [5],
        "missing_failed_reason.deliveries.delivery_status": [5],
        "event_outside_delivery.route_events.event_at": [3],
        "odometer_decrease.maintenance.odometer_km": [2],
        "maintenance_delivery_overlap.maintenance.started_at": [3],
        "cost_outlier.deliveries.toll_cost": [4],
        "resource_overlap.deliveries.driver_id": [7],
        "resource_overlap.deliveries.vehicle_id": [7],
        "breakdown_without_repair.route_events.event_type": [4],
    }
    sort_keys = list(
        zip(
            issues.severity.map(SEVERITIES.index),
            issues.table_name,
            issues.check_id,
            strict=True,
        )
    )
    assert sort_keys == sorted(sort_keys)


def test_reports_missing_tables_and_schema_drift(spark, tmp_path):
    tables = {
        name: to_arrow_table(name, rows)
        for name, rows in make_valid_tables().items()
        if name != "route_events"
    }
    tables["customers"] = (
        tables["customers"]
        .drop_columns("contract_end_date")
        .append_column("fax", pa.array(["", ""]))
    )
    tables["maintenance"] = tables["maintenance"].set_column(
        7, "downtime_hours", pa.array(["half an hour"])
    )
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert dict(
        quality_issues(spark, str(tmp_path)).select("check_id", "severity").collect()
    ) == {
        "missing_table.route_events": "critical",
        "missing_column.customers.contract_end_date": "critical",
        "wrong_column_type.maintenance.downtime_hours": "critical",
        "unknown_columns.customers.fax": "warning",
    }


def test_casts_compatible_numeric_types_and_reports_overflow(spark, tmp_path):
    tables = {
        name: to_arrow_table(name, rows) for name, rows in make_valid_tables().items()
    }
    column_overrides = {
        ("customers", "default_sla_hours"): pa.array([48, 24], pa.int64()),
        ("customers", "payment_terms_days"): pa.array([30.0, 0.0]),
        ("customers", "customer_segment"): pa.array(["small", "Huge"]),
        ("drivers", "experience_years"): pa.array([Decimal(5)], pa.decimal128(38, 10)),
        ("maintenance", "downtime_hours"): pa.array(
            [Decimal(10**12)], pa.decimal128(20, 2)
        ),
    }
    for (name, column), values in column_overrides.items():
        tables[name] = tables[name].drop_columns(column).append_column(column, values)
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")
    assert dict(
        quality_issues(spark, str(tmp_path))
        .select("check_id", "sample_values")
        .collect()
    ) == {
        "unfitting_value.maintenance.downtime_hours": ["1000000000000.00"],
        "unknown_category.customers.customer_segment": ["Huge"],
    }


def test_exit_code_respects_fail_on_severity(spark, tmp_path):
    tables_with_warnings = make_tables_with_extra_rows(
        freight_orders=[order(4, cargo_weight_kg=1050)], deliveries=[delivery(4)]
    )
    command = [
        "quality",
        "--input",
        write_tables(tmp_path / "in", tables_with_warnings),
        "--output",
        str(tmp_path / "out"),
    ]
    assert cli.main(command) == cli.SUCCESS
    assert (
        cli.main([*command, "--fail-on", "warning", "--json-profiles"])
        == cli.CHECK_FAILED
    )
    output_path = get_current_output_path(spark, tmp_path / "out")
    assert (
        json.loads((output_path / "summary.json").read_text())["status"]
        == "passed_with_warnings"
    )
    assert spark.read.json(str(output_path / "column_profiles.json")).count() == 81


def test_quarantine_cascades_from_invalid_customer_to_orders_deliveries_and_events(
    spark, tmp_path
):
    tables = make_valid_tables() | {
        "customers": [make_customer(1), make_customer(2, customer_segment="huge")]
    }
    tables["route_events"] += [
        make_event(5, 1),
        make_event(5, 1, event_at=hours_after_start(0)),
    ]
    counts = index_by_key(
        quarantine_split(
            spark, write_tables(tmp_path / "in", tables), str(tmp_path / "out")
        ),
        "table_name",
    )
    orphan_counts = {
        name: row["orphaned_rows"]
        for name, row in counts.items()
        if row["orphaned_rows"]
    }
    assert orphan_counts == {"freight_orders": 1, "deliveries": 1, "route_events": 1}
    events_df = spark.read.parquet(
        str(get_current_output_path(spark, tmp_path / "out") / "route_events.parquet")
    )
    assert_same_rows(
        events_df.select("event_id", "disposition", "broken_rules"),
        [
            (1, "kept", []),
            (2, "orphaned", ["parent_not_kept.delivery_id"]),
            (5, "faulty", ["duplicate_primary_key.event_id"]),
            (
                5,
                "faulty",
                ["duplicate_primary_key.event_id", "event_outside_delivery.event_at"],
            ),
        ],
    )


def test_quarantine_preserves_source_rows_and_enforces_referential_integrity(
    spark, awkward_dir, tmp_path
):
    quarantine_split(spark, awkward_dir, str(tmp_path))
    for name, table in SOURCES.items():
        output_df = spark.read.parquet(
            str(get_current_output_path(spark, tmp_path) / f"{name}.parquet")
        ).select(table.columns)
        assert_same_rows(
            output_df,
            (row.values() for row in to_records(read_table(spark, awkward_dir, name))),
        )
    assert keys.orphans(valid_rows_reader(spark, str(tmp_path))).isEmpty()


def test_quarantine_avoids_sorting_skewed_events(
    cluster_like, tmp_path, monkeypatch, capsys
):
    original_store, writer_limits = quality.store, []

    def store_spy(df, path, *partition_by):
        if path.endswith("route_events.parquet"):
            df.collect()
            df.explain()
            writer_limits.append(
                int(cluster_like.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        return original_store(df, path, *partition_by)

    monkeypatch.setattr(quality, "store", store_spy)
    base_event = make_valid_tables()["route_events"][0]
    tables = make_tables_with_extra_rows(
        route_events=[base_event | {"event_id": 100 + n // 2} for n in range(2000)]
    )
    counts = index_by_key(
        quarantine_split(cluster_like, write_tables(tmp_path / "in", tables)),
        "table_name",
    )
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        "ShuffledHashJoin" in final_plan
        and "SortMergeJoin" not in final_plan
        and writer_limits[0] > 3
    )
    assert counts["route_events"]["faulty_rows"] == 2001
