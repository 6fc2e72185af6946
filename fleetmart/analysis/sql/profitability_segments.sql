WITH labelled AS (
    SELECT profit, loss, complete_revenue,
        unnest(['priority', 'customer_segment', 'breakdown', 'operational_overload']) AS dimension,
        unnest([priority, customer_segment, if(has_breakdown, 'with', 'without'), if(overloaded, 'with', 'without')])
            AS segment
    FROM trips
    JOIN loaded_customers USING (customer_id)
)
SELECT dimension, segment,
    count(*) AS deliveries_count,
    count(profit) AS complete_financial_count,
    count(*) FILTER (profit < 0) AS loss_making_deliveries,
    avg((profit < 0)::INT) AS loss_making_delivery_rate,
    sum(loss) AS loss_amount,
    sum(profit) / nullif(sum(complete_revenue), 0) AS group_margin_pct
FROM labelled
GROUP BY dimension, segment
