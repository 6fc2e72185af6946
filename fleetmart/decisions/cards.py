"""Score and prioritize proposed actions. A high score never overrides insufficient evidence."""

from pyspark.sql import DataFrame

from fleetmart.functions.frames import (
    aggregate,
    add_columns,
    first_matching_label,
    project,
)
from fleetmart.functions.text import is_one_of
from fleetmart.sources.schema import RATINGS

# Score for each evidence level, on the same 1 to 5 scale as the ratings.
EVIDENCE_SCORES = {
    "strong_observational_evidence": 5,
    "moderate_or_secondary_evidence": 3.5,
    "descriptive_only": 2,
    "insufficient_evidence": 1,
}
ACTION_TYPES = ("implement", "pilot", "monitor", "collect_more_data", "do_not_act_yet")
# Weight of each rating; the maximum weighted score is 100. Effort and risk are reverse-scored.
WEIGHTS = {
    "business_impact": 5,
    "evidence_score": 4,
    "confidence": 3,
    "urgency": 3,
    "reversibility": 2,
    "(6 - implementation_effort)": 2,
    "(6 - operational_risk)": 1,
}
FIRST_PRIORITY_SCORE = 70
SECOND_PRIORITY_SCORE = 55

_REJECTION_REASON = first_matching_label(
    {
        f"{rating} must lie between 1 and 5": f"({rating} BETWEEN 1 AND 5) IS NOT TRUE"
        for rating in RATINGS
    }
    | {
        "evidence_level is unknown": f"({is_one_of('evidence_level', EVIDENCE_SCORES)}) IS NOT TRUE",
        "action_type is unknown": f"({is_one_of('action_type', ACTION_TYPES)}) IS NOT TRUE",
    }
)


def get_rejected_cards(cards: DataFrame) -> DataFrame:
    """Return the cards that fail validation, with a `reason` column."""
    return add_columns(cards, reason=_REJECTION_REASON).filter("reason IS NOT NULL")


def score_cards(cards: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Return each valid card with its score, priority, decision status and total net effect of its base scenarios."""
    evidence_map_args = ", ".join(
        f"'{level}', {score}D" for level, score in EVIDENCE_SCORES.items()
    )
    scored_cards = add_columns(
        cards.filter(f"{_REJECTION_REASON} IS NULL"),
        evidence_score=f"map({evidence_map_args})[evidence_level]",
        priority_score=" + ".join(
            f"{weight} * {rating}" for rating, weight in WEIGHTS.items()
        ),
        priority=f"""
            CASE WHEN action_type = 'do_not_act_yet' THEN 'HOLD'
                 WHEN action_type IN ('collect_more_data', 'monitor') THEN 'P3'
                 WHEN evidence_level = 'insufficient_evidence' THEN 'HOLD'
                 WHEN priority_score >= {FIRST_PRIORITY_SCORE} THEN 'P1'
                 WHEN priority_score >= {SECOND_PRIORITY_SCORE} THEN 'P2'
                 ELSE 'P3' END""",
        decision_status="""
            CASE WHEN priority = 'HOLD' THEN 'blocked_by_evidence'
                 WHEN action_type = 'collect_more_data' THEN 'monitoring'
                 ELSE 'proposed' END""",
        in_pilot_plan="priority IN ('P1', 'P2')",
        primary_kpi="get(target_kpis, 0)",
    )
    base_effects = aggregate(
        scenarios.filter("scenario = 'base'"),
        ["card_id"],
        base_net_effect="sum(net_effect)",
    )
    return scored_cards.join(base_effects, "card_id", "left")


def build_decision_register(scored_cards: DataFrame) -> DataFrame:
    """Return each proposal's status, evidence level, owner and the data required to revisit the decision."""
    output_cols = (
        "card_id",
        "title",
        "action_type",
        "priority",
        "decision_status",
        "owner_role",
    )
    return project(
        scored_cards, *output_cols, basis="evidence_level", required_data="target_kpis"
    )


def build_pilot_plan(scored_cards: DataFrame) -> DataFrame:
    """Return the proposals selected for a pilot, with their primary and guardrail KPIs."""
    output_cols = (
        "card_id",
        "title",
        "owner_role",
        "priority",
        "priority_score",
        "base_net_effect",
        "primary_kpi",
    )
    guardrail_expr = "filter(target_kpis, (kpi, place) -> place > 0)"
    return project(
        scored_cards.filter("in_pilot_plan"),
        *output_cols,
        guardrail_kpis=guardrail_expr,
    )
