"""What-if estimates of a proposed action's value under stated assumptions. Results are illustrative, not forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    explode_variants,
    first_matching_label,
    project,
)
from fleetmart.functions.numbers import safe_divide
from fleetmart.functions.text import quote

# Predicate matching the cases that each scenario type aims to prevent.
CASE_KINDS = {
    "late_express": "is_late AND priority = 'express'",
    "breakdown_loss": "is_loss_making AND has_breakdown",
}
_REJECTION_REASON = first_matching_label(
    {
        "coverage_share must lie between 0 and 1": "(coverage_share BETWEEN 0 AND 1) IS NOT TRUE",
        "assumed_reduction_share must lie between 0 and 1": "(assumed_reduction_share BETWEEN 0 AND 1) IS NOT TRUE",
        "program_cost must be at least 0": "(program_cost >= 0) IS NOT TRUE",
    }
)


def get_rejected_scenarios(assumptions: DataFrame) -> DataFrame:
    """Return the scenarios that fail validation, with a `reason` column."""
    return add_columns(assumptions, reason=_REJECTION_REASON).filter(
        "reason IS NOT NULL"
    )


def _count_baseline_cases(trips: DataFrame) -> DataFrame:
    """Count trips by case kind and route. Rows with a null route hold the totals across all routes."""
    route_counts = aggregate(
        trips,
        ["route_id"],
        **{kind: f"count_if({predicate})" for kind, predicate in CASE_KINDS.items()},
    )
    scopes = [
        (quote(kind), route_expr, kind)
        for kind in CASE_KINDS
        for route_expr in ("route_id", "NULL")
    ]
    case_counts = route_counts.selectExpr(
        explode_variants(["measured_kind", "measured_route", "cases"], scopes)
    )
    return aggregate(
        case_counts, ["measured_kind", "measured_route"], measured_cases="sum(cases)"
    )


def evaluate_scenarios(assumptions: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute benefit and payback for each valid scenario. A null `baseline_cases` defaults to the observed count."""
    valid_scenarios = assumptions.filter(f"{_REJECTION_REASON} IS NULL")
    observed_counts = _count_baseline_cases(trips)
    join_condition = expr("case_kind = measured_kind AND route_id <=> measured_route")
    estimates = add_columns(
        valid_scenarios.join(observed_counts, join_condition, "left"),
        cases="coalesce(baseline_cases, measured_cases, 0)",
        prevented="cases * coverage_share * assumed_reduction_share",
        preserved="prevented * value_per_case",
    )
    return project(
        estimates,
        "scenario_id",
        "card_id",
        "scenario",
        baseline_cases="cases",
        prevented_cases="double(prevented)",
        preserved_profit="double(preserved)",
        net_effect="double(preserved - program_cost)",
        payback_months=safe_divide(
            "program_cost", safe_divide("preserved", "evaluation_period_months")
        ),
    )
