"""Narrow input tables for model fitting, materialized once because each fit scans them many times."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from fleetmart.functions.frames import add_columns
from fleetmart.functions.numbers import OVERLOAD_TOLERANCE, quotient_exceeds
from fleetmart.operators.quantiles import central_range
from fleetmart.sources.scratch import materialize
from fleetmart.stats.design import Model

WITHIN_LOAD_TOLERANCE = f"capacity_kg <> 0 AND NOT {quotient_exceeds('cargo_weight_kg', 'capacity_kg', OVERLOAD_TOLERANCE)}"
_DERIVED_COLUMNS = {
    "is_express": "priority = 'express'",
    "log_loading_minutes": "log1p(greatest(loading_delay_minutes, 0))",
    "within_load_tolerance": WITHIN_LOAD_TOLERANCE,
}


def with_exposures(model_trips: DataFrame) -> DataFrame:
    """Add the derived columns used only by the hypothesis tests."""
    return add_columns(model_trips, **_DERIVED_COLUMNS)


def materialize_trips(
    model_trips: DataFrame, models: Iterable[Model], *extra_columns: str
) -> DataFrame:
    """Materialize the columns required by the models, plus `extra_columns`."""
    required_columns = [
        column
        for model in models
        for column in (*model.numeric_columns, *model.factors)
    ]
    return materialize(
        with_exposures(model_trips).selectExpr(
            *dict.fromkeys([*required_columns, *extra_columns])
        )
    )


def materialize_months(model_months: DataFrame) -> DataFrame:
    return materialize(
        add_columns(
            model_months, log_km="ln(actual_distance_km)", log_hours="ln(trip_hours)"
        )
    )


def filter_known_outcome(trips: DataFrame, model: Model) -> DataFrame:
    """Keep trips with a non-null outcome: known lateness, or complete financial data for monetary outcomes."""
    return trips.filter(f"{model.outcome} IS NOT NULL")


def trim_profit_outliers(trips: DataFrame) -> DataFrame:
    """Keep trips whose profit is between the exact 1st and 99th percentiles, inclusive."""
    bounds = central_range(trips, "delivery_profit")
    if bounds is None:
        return trips
    return trips.filter(
        f"CAST(delivery_profit AS DECIMAL(38,4)) BETWEEN {bounds[0]}BD AND {bounds[1]}BD"
    )
