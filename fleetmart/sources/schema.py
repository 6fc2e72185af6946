"""Schemas and value constraints for all input tables.

Readers, quality rules and CSV parsing are all generated from these definitions, making this module
the single source of truth for columns and limits.
"""

from dataclasses import dataclass

MONEY = "decimal(14,2)"
TIME = "timestamp_ntz"
POSITIVE = "> 0"
NON_NEGATIVE = ">= 0"
CURRENCY_CODE = "RUB"


@dataclass(frozen=True)
class Field:
    """A column definition. Values that violate `floor` are invalid; values above `ceiling` are only outliers."""

    name: str
    sql_type: str
    optional: bool = False
    accepted: tuple[str, ...] = ()
    floor: str | None = None
    ceiling: int | None = None
    parent: str | None = None

    @property
    def kind(self) -> str:
        """The base type, ignoring width and precision: integer, decimal, boolean, date, timestamp_ntz or string."""
        return (
            "integer"
            if self.sql_type in ("smallint", "int", "bigint")
            else self.sql_type.partition("(")[0]
        )

    @property
    def is_number(self) -> bool:
        return self.kind in ("integer", "decimal")

    @property
    def scale(self) -> int:
        """The number of digits after the decimal point."""
        return (
            int(self.sql_type.rstrip(")").partition(",")[2])
            if self.kind == "decimal"
            else 0
        )


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the ID column."""

    name: str
    fields: tuple[Field, ...]
    business_keys: tuple[tuple[str, ...], ...] = ()

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if not field.optional]

    @property
    def optional(self) -> list[str]:
        return [field.name for field in self.fields if field.optional]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# Columns, accepted values and outlier thresholds for the eight operational source tables.
CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("customer_name", "string"),
        Field("customer_segment", "string", accepted=("small", "medium", "enterprise")),
        Field("industry", "string"),
        Field("contract_start_date", "date"),
        Field("contract_end_date", "date", optional=True),
        Field("default_sla_hours", "smallint", floor=POSITIVE),
        Field("payment_terms_days", "smallint", floor=NON_NEGATIVE),
        Field("is_active", "boolean"),
    ),
    business_keys=(("customer_name",),),
)
ROUTES = Table(
    "routes",
    (
        Field("route_id", "bigint"),
        Field("route_code", "string"),
        Field("origin_region", "string"),
        Field("destination_region", "string"),
        Field("standard_distance_km", "decimal(10,2)", floor=POSITIVE, ceiling=15_000),
        Field("standard_transit_hours", "decimal(8,2)", floor=POSITIVE, ceiling=500),
        Field(
            "route_class", "string", accepted=("regional", "interregional", "long_haul")
        ),
        Field("is_active", "boolean"),
    ),
    business_keys=(
        ("route_code",),
        ("origin_region", "destination_region", "route_class"),
    ),
)
DRIVERS = Table(
    "drivers",
    (
        Field("driver_id", "bigint"),
        Field("driver_code", "string"),
        Field("hire_date", "date"),
        Field("experience_years", "decimal(4,1)", floor=NON_NEGATIVE),
        Field("license_class", "string", accepted=("b", "c", "ce")),
        Field("home_region", "string"),
        Field(
            "employment_status", "string", accepted=("active", "leave", "terminated")
        ),
    ),
    business_keys=(("driver_code",),),
)
VEHICLES = Table(
    "vehicles",
    (
        Field("vehicle_id", "bigint"),
        Field("vehicle_code", "string"),
        Field(
            "vehicle_type", "string", accepted=("van", "truck", "refrigerated_truck")
        ),
        Field("capacity_kg", "decimal(10,2)", floor=POSITIVE, ceiling=100_000),
        Field("manufacture_year", "smallint"),
        Field(
            "fuel_type", "string", accepted=("diesel", "petrol", "electric", "hybrid")
        ),
        Field("fuel_consumption_l_100km", "decimal(6,2)", floor=POSITIVE, ceiling=200),
        Field(
            "odometer_at_observation_start_km",
            "decimal(12,2)",
            floor=NON_NEGATIVE,
            ceiling=5_000_000,
        ),
        Field("home_region", "string"),
        Field(
            "service_status", "string", accepted=("active", "maintenance", "retired")
        ),
    ),
    business_keys=(("vehicle_code",),),
)
VEHICLE_TYPES = VEHICLES.field("vehicle_type").accepted
FREIGHT_ORDERS = Table(
    "freight_orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", parent="customers"),
        Field("route_id", "bigint", parent="routes"),
        Field("created_at", TIME),
        Field("requested_pickup_at", TIME),
        Field("promised_delivery_at", TIME),
        Field("cargo_type", "string", accepted=("general", "fragile", "refrigerated")),
        Field("cargo_weight_kg", "decimal(10,2)", floor=POSITIVE, ceiling=100_000),
        Field("distance_planned_km", "decimal(10,2)", floor=POSITIVE, ceiling=15_000),
        Field("quoted_revenue", MONEY, floor=NON_NEGATIVE, ceiling=10_000_000),
        Field("priority", "string", accepted=("standard", "express")),
        Field(
            "order_status",
            "string",
            accepted=("created", "assigned", "completed", "cancelled"),
        ),
    ),
)
DIRECT_COSTS = (
    "fuel_cost",
    "driver_cost",
    "toll_cost",
    "maintenance_allocated_cost",
    "other_cost",
)
DELIVERIES = Table(
    "deliveries",
    (
        Field("delivery_id", "bigint"),
        Field("order_id", "bigint", parent="freight_orders"),
        Field("driver_id", "bigint", parent="drivers"),
        Field("vehicle_id", "bigint", parent="vehicles"),
        Field("planned_departure_at", TIME),
        Field("actual_departure_at", TIME, optional=True),
        Field("actual_delivery_at", TIME, optional=True),
        Field(
            "distance_actual_km",
            "decimal(10,2)",
            optional=True,
            floor=POSITIVE,
            ceiling=20_000,
        ),
        Field(
            "delivery_status",
            "string",
            accepted=("planned", "in_transit", "delivered", "failed", "cancelled"),
        ),
        *(
            Field(cost, MONEY, optional=True, floor=NON_NEGATIVE, ceiling=5_000_000)
            for cost in DIRECT_COSTS
        ),
        Field(
            "penalty_amount",
            MONEY,
            optional=True,
            floor=NON_NEGATIVE,
            ceiling=10_000_000,
        ),
    ),
    business_keys=(("order_id",),),
)
ROUTE_EVENTS = Table(
    "route_events",
    (
        Field("event_id", "bigint"),
        Field("delivery_id", "bigint", parent="deliveries"),
        Field("event_at", TIME),
        Field("event_end_at", TIME, optional=True),
        Field(
            "event_type",
            "string",
            accepted=(
                "traffic",
                "weather",
                "loading_delay",
                "unloading_delay",
                "breakdown",
                "route_deviation",
            ),
        ),
        Field("severity", "string", accepted=("low", "medium", "high")),
        Field("delay_minutes", "int", floor=NON_NEGATIVE, ceiling=43_200),
        Field("extra_cost", MONEY, floor=NON_NEGATIVE, ceiling=5_000_000),
        Field("region", "string"),
        Field("notes_code", "string", optional=True),
    ),
    business_keys=(("delivery_id", "event_at", "event_type"),),
)
MAINTENANCE = Table(
    "maintenance",
    (
        Field("maintenance_id", "bigint"),
        Field("vehicle_id", "bigint", parent="vehicles"),
        Field(
            "maintenance_type", "string", accepted=("scheduled", "repair", "inspection")
        ),
        Field("started_at", TIME),
        Field("completed_at", TIME, optional=True),
        Field("odometer_km", "decimal(12,2)", floor=NON_NEGATIVE, ceiling=5_000_000),
        Field("cost_amount", MONEY, floor=NON_NEGATIVE, ceiling=10_000_000),
        Field(
            "downtime_hours",
            "decimal(10,2)",
            optional=True,
            floor=NON_NEGATIVE,
            ceiling=10_000,
        ),
        Field("issue_category", "string", optional=True),
        Field(
            "maintenance_status",
            "string",
            accepted=("scheduled", "in_progress", "completed", "cancelled"),
        ),
    ),
)
SOURCES = {
    table.name: table
    for table in (
        CUSTOMERS,
        ROUTES,
        DRIVERS,
        VEHICLES,
        FREIGHT_ORDERS,
        DELIVERIES,
        ROUTE_EVENTS,
        MAINTENANCE,
    )
}

# CSV bundles from subcontractors: `exports` has one row per bundle, `export_lines` one row per file line.
EXPORTS = Table(
    "exports",
    (
        Field("export_id", "bigint"),
        Field("carrier_code", "string"),
        Field("received_at", TIME),
        Field("metadata_json", "string", optional=True),
    ),
)
EXPORT_LINES = Table(
    "export_lines",
    (
        Field("export_id", "bigint", parent="exports"),
        Field("file_name", "string"),
        Field("line_no", "int"),
        Field("line_text", "string"),
    ),
)

# Manually maintained planning tables.
RATINGS = (
    "business_impact",
    "confidence",
    "urgency",
    "reversibility",
    "implementation_effort",
    "operational_risk",
)
ACTION_CARDS = Table(
    "action_cards",
    (
        Field("card_id", "bigint"),
        Field("title", "string"),
        Field("owner_role", "string"),
        Field("evidence_level", "string"),
        Field("action_type", "string"),
        *(Field(rating, "int") for rating in RATINGS),
        Field("target_kpis", "array<string>"),
    ),
)
SCENARIO_ASSUMPTIONS = Table(
    "scenario_assumptions",
    (
        Field("scenario_id", "bigint"),
        Field("card_id", "bigint", parent="action_cards"),
        Field("scenario", "string"),
        Field("case_kind", "string"),
        Field("route_id", "bigint", optional=True),
        Field("baseline_cases", "bigint", optional=True),
        Field("coverage_share", "decimal(5,2)"),
        Field("assumed_reduction_share", "decimal(5,2)"),
        Field("value_per_case", MONEY),
        Field("program_cost", MONEY),
        Field("evaluation_period_months", "int"),
    ),
)

# Fleet membership periods, from `entered_on` until `left_on`. A null `left_on` means the period is open-ended.
FLEET_PERIODS = Table(
    "fleet_periods",
    (
        Field("period_id", "bigint"),
        Field("vehicle_id", "bigint", parent="vehicles"),
        Field("entered_on", "date"),
        Field("left_on", "date", optional=True),
    ),
)

TABLES = SOURCES | {
    table.name: table
    for table in (
        EXPORTS,
        EXPORT_LINES,
        ACTION_CARDS,
        SCENARIO_ASSUMPTIONS,
        FLEET_PERIODS,
    )
}
