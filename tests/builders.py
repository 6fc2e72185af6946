"""Builders for small test tables. All names, codes and amounts are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetmart.sources.parquet import TableReader
from fleetmart.sources.schema import TABLES, Field

Tables = Mapping[str, Sequence[dict]]

PERIOD_START = datetime(2024, 3, 1, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def hours_after_start(hours: float) -> datetime:
    """Return the timestamp the given number of hours after the start of the test period."""
    return PERIOD_START + timedelta(hours=hours)


def _make_row(table_name: str, values: Sequence, changes: dict) -> dict:
    assert changes.keys() <= set(TABLES[table_name].columns)
    return dict(zip(TABLES[table_name].columns, values, strict=True)) | changes


def make_customer(number: int, /, **changes) -> dict:
    values = [
        number,
        f"Shipper {number}",
        "small",
        "timber",
        date(2023, 1, 1),
        None,
        48,
        30,
        True,
    ]
    return _make_row("customers", values, changes)


def make_route(number: int, /, **changes) -> dict:
    return _make_row(
        "routes",
        [number, f"R-{number}", "North", f"South {number}", 500, 10, "regional", True],
        changes,
    )


def make_driver(number: int, /, **changes) -> dict:
    return _make_row(
        "drivers",
        [number, f"D-{number}", date(2020, 1, 1), 5, "ce", "North", "active"],
        changes,
    )


def make_vehicle(number: int, /, **changes) -> dict:
    values = [
        number,
        f"V-{number}",
        "truck",
        1000,
        2020,
        "diesel",
        25,
        50_000,
        "North",
        "active",
    ]
    return _make_row("vehicles", values, changes)


def order(number: int, /, **changes) -> dict:
    """Build an order with pickup `number` days after the period start and delivery promised ten hours later."""
    timestamps = [hours_after_start(24 * number + offset) for offset in (-24, 0, 10)]
    return _make_row(
        "freight_orders",
        [number, 1, 1, *timestamps, "general", 800, 500, 1000, "standard", "completed"],
        changes,
    )


def delivery(number: int, /, **changes) -> dict:
    """Build an on-time delivery for order `number` that takes eight hours and costs 500."""
    timestamps = [hours_after_start(24 * number + offset) for offset in (0, 0, 8)]
    return _make_row(
        "deliveries",
        [
            number,
            number,
            1,
            1,
            *timestamps,
            500,
            "delivered",
            100,
            100,
            100,
            100,
            100,
            0,
        ],
        changes,
    )


def make_event(number: int, delivery_id: int, /, **changes) -> dict:
    event_at = hours_after_start(24 * delivery_id + 1) + timedelta(minutes=number)
    return _make_row(
        "route_events",
        [
            number,
            delivery_id,
            event_at,
            event_at,
            "traffic",
            "low",
            10,
            50,
            "North",
            None,
        ],
        changes,
    )


def make_service_visit(number: int, /, **changes) -> dict:
    """Build a service visit completed before the start of the test period."""
    timestamps = [hours_after_start(number - 100), hours_after_start(number - 99.5)]
    return _make_row(
        "maintenance",
        [
            number,
            1,
            "scheduled",
            *timestamps,
            49_000 + number,
            300,
            0.5,
            None,
            "completed",
        ],
        changes,
    )


def make_valid_tables() -> dict[str, list[dict]]:
    """Build the eight source tables with rows that pass every validation rule."""
    return {
        "customers": [make_customer(1), make_customer(2)],
        "routes": [make_route(1)],
        "drivers": [make_driver(1)],
        "vehicles": [make_vehicle(1)],
        "freight_orders": [order(1), order(2), order(3, customer_id=2)],
        "deliveries": [delivery(1), delivery(2), delivery(3)],
        "route_events": [make_event(1, 1), make_event(2, 3)],
        "maintenance": [make_service_visit(1)],
    }


def _to_arrow_array(field: Field, rows: Sequence[dict]) -> pa.Array:
    values = [row[field.name] for row in rows]
    if field.kind != "decimal":
        return pa.array(values, _ARROW_TYPES[field.sql_type])
    precision = int(field.sql_type.partition("(")[2].partition(",")[0])
    return pa.array(
        [None if value is None else Decimal(str(value)) for value in values],
        pa.decimal128(precision, field.scale),
    )


def to_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.table(
        {
            field.name: _to_arrow_array(field, rows)
            for field in TABLES[table_name].fields
        }
    )


def to_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[dict]
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), TABLES[table_name].ddl
    )


def make_table_reader(spark: SparkSession, tables: Tables) -> TableReader:
    return lambda name: to_dataframe(spark, name, tables.get(name, []))


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
