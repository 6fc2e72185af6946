WITH rated AS (
    SELECT *,
        [business_impact, confidence, urgency, reversibility, implementation_effort, operational_risk] AS ratings,
        CASE evidence_level WHEN 'strong_observational_evidence' THEN 5 WHEN 'moderate_or_secondary_evidence' THEN 3.5
            WHEN 'descriptive_only' THEN 2 WHEN 'insufficient_evidence' THEN 1 END AS evidence
    FROM action_cards
)
SELECT card_id,
    18 + 5 * business_impact + 4 * evidence::DOUBLE + 3 * (confidence + urgency)
        + 2 * (reversibility - implementation_effort) - operational_risk AS priority_score,
    CASE WHEN action_type IN ('collect_more_data', 'monitor') THEN 'P3'
         WHEN action_type = 'do_not_act_yet' OR evidence = 1 THEN 'HOLD'
         ELSE 'P' || (1 + (priority_score < 70)::INT + (priority_score < 55)::INT) END AS priority,
    if(action_type = 'collect_more_data', 'monitoring', if(priority = 'HOLD', 'blocked_by_evidence', 'proposed'))
        AS decision_status,
    priority IN ('P1', 'P2') AS in_pilot_plan,
    target_kpis[1] AS primary_kpi,
    (SELECT sum(net_effect) FROM scenario_effects s WHERE s.card_id = r.card_id AND scenario = 'base') AS base_net_effect
FROM rated r
WHERE len([rating FOR rating IN ratings IF rating BETWEEN 1 AND 5]) = 6
    AND evidence IS NOT NULL
    AND action_type IN ('implement', 'pilot', 'monitor', 'collect_more_data', 'do_not_act_yet')
