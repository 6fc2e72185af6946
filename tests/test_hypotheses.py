"""Compare each protocol model with a dense reference fit on rows derived by DuckDB from the same sources."""

import json
import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fleetmart import equivalent_sql
from fleetmart.hypotheses import protocol, queries
from fleetmart.stats.tails import chi_square_sf, f_sf
from tests import textbook
from tests.comparing import connect_duckdb

TRIP_FACTORS = ["route_id", "vehicle_type", "customer_segment", "calendar_month"]
INCIDENT_FLAGS = ["has_loading_delay", "has_traffic", "has_weather"]
BREAKDOWN_TERMS = (
    ["has_breakdown", "km", "overloaded", "has_loading_delay"],
    [*TRIP_FACTORS, "priority"],
)
LOGISTIC_TERMS = {
    ("H1", "primary"): (
        "late",
        ["has_loading_delay", "km"],
        [*TRIP_FACTORS, "priority", "cargo_type"],
    ),
    ("H1", "duration"): (
        "late",
        ["log_minutes", "km"],
        [*TRIP_FACTORS, "priority", "cargo_type"],
    ),
    ("H2", "primary"): (
        "late",
        ["express", "km", *INCIDENT_FLAGS],
        [*TRIP_FACTORS, "cargo_type"],
    ),
    ("H2", "no_events"): ("late", ["express", "km"], [*TRIP_FACTORS, "cargo_type"]),
    ("H3", "primary"): ("losing", *BREAKDOWN_TERMS),
}


@pytest.fixture(scope="module")
def trips(sample_dir) -> pd.DataFrame:
    derived_columns = """NOT on_time AS late, profit < 0 AS losing, priority = 'express' AS express,
        distance_planned_km / 1000 AS km, ln(1 + greatest(loading_delay_minutes, 0)) AS log_minutes"""
    return (
        connect_duckdb(sample_dir)
        .sql(
            f"SELECT *, {derived_columns} FROM ({equivalent_sql.get_term_sql('model_trips')})"
        )
        .df()
    )


@pytest.fixture(scope="module")
def months(sample_dir) -> pd.DataFrame:
    """Return vehicle-month rows in a fixed order so seeded random draws are reproducible."""
    months_df = (
        connect_duckdb(sample_dir).sql(equivalent_sql.get_term_sql("model_months")).df()
    )
    return months_df.sort_values(["vehicle_id", "calendar_month"], ignore_index=True)


def assert_includes(actual: dict, expected: dict, rel: float = 1e-6):
    expected_approx = {
        name: value if value is None or value is True else approx(value, rel=rel)
        for name, value in expected.items()
    }
    assert {name: actual[name] for name in expected} == expected_approx


def fit_reference_logistic(trips, hypothesis_id, model_name="primary"):
    outcome, numeric_columns, factors = LOGISTIC_TERMS[hypothesis_id, model_name]
    sample_df = trips.dropna(subset=outcome)
    design = textbook.build_design_matrix(sample_df, numeric_columns, factors)
    fit = textbook.fit_logistic(design, sample_df[outcome])
    counts = {"observations": len(sample_df), "events": sample_df[outcome].sum()}
    return design, fit, counts | fit.of(numeric_columns[0], "odds_ratio", math.exp)


def make_untrimmed_and_trimmed_samples(df):
    return {
        "untrimmed": df,
        "trimmed": df[df.profit.between(*df.profit.quantile([0.01, 0.99]))],
    }


def filter_large_customer_trips(trips):
    return (
        trips[trips.complete]
        .groupby("customer_id")
        .filter(lambda customer_trips: len(customer_trips) >= 90)
    )


def fit_reference_customer_effects(df):
    numeric_columns = ["km", *INCIDENT_FLAGS, "has_breakdown", "has_route_deviation"]
    factors = [
        "customer_id",
        "route_id",
        "priority",
        "cargo_type",
        "vehicle_type",
        "calendar_month",
    ]
    fit = textbook.fit_ols(
        textbook.build_design_matrix(df, numeric_columns, factors), df.profit
    )
    return fit, {
        term: fit.of(term)["estimate"]
        for term in fit.terms
        if term.startswith("customer_id")
    }


def build_monthly_design_matrix(months):
    return textbook.build_design_matrix(
        months,
        ["serviced_before", "vehicle_age_years"],
        ["vehicle_type", "calendar_month"],
    )


@pytest.mark.parametrize(
    ("matters", "enough", "too_little"),
    [
        (partial(protocol.risk_difference_matters, "H1"), [0.01], [0.0099, -0.5]),
        (
            partial(protocol.risk_difference_matters, "H2"),
            [0.005, -0.005],
            [0.0049, -0.0049],
        ),
        (partial(protocol.risk_difference_matters, "H3"), [0.02], [0.0199, -0.5]),
        (protocol.lost_profit_matters, [-5000], [-4999.9, 9000]),
        (protocol.rate_ratio_matters, [0.8, 1.2], [0.801, 1.199]),
        (
            partial(protocol.risk_difference_matters, "H6"),
            [0.02, -0.02],
            [0.0199, -0.0199],
        ),
    ],
)
def test_practical_significance_thresholds_are_inclusive(matters, enough, too_little):
    assert all(map(matters, enough)) and not any(map(matters, [*too_little, None]))
