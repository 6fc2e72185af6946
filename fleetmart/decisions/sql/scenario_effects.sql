WITH counted AS (
    SELECT *, coalesce(s.baseline_cases, (
        SELECT count(*)
        FROM trips t
        WHERE t.route_id = coalesce(s.route_id, t.route_id) AND (
            case_kind = 'late_express' AND priority = 'express' AND NOT on_time
            OR case_kind = 'breakdown_loss' AND has_breakdown AND profit < 0
        )
    )) AS cases
    FROM scenario_assumptions s
    WHERE coverage_share BETWEEN 0 AND 1 AND assumed_reduction_share BETWEEN 0 AND 1 AND program_cost >= 0
)
SELECT scenario_id, card_id, scenario,
    cases AS baseline_cases,
    cases::DOUBLE * coverage_share * assumed_reduction_share AS prevented_cases,
    prevented_cases * value_per_case AS preserved_profit,
    preserved_profit - program_cost AS net_effect,
    program_cost * nullif(evaluation_period_months, 0)::DOUBLE / nullif(preserved_profit, 0) AS payback_months
FROM counted
