WITH losses AS (
    SELECT if(route_id IS NULL, 'customer', 'route') AS dimension, coalesce(route_id, customer_id) AS entity_id,
        count(*) AS deliveries_count, sum(loss) AS loss_amount
    FROM trips
    WHERE complete
    GROUP BY GROUPING SETS ((route_id), (customer_id))
)
SELECT dimension, entity_id, row_number() OVER ranked AS rank_no, deliveries_count, loss_amount,
    sum(loss_amount) OVER ranked / nullif(sum(loss_amount) OVER whole, 0) AS cumulative_loss_share,
    sum(deliveries_count) OVER ranked / sum(deliveries_count) OVER whole AS cumulative_delivery_share
FROM losses
WINDOW whole AS (PARTITION BY dimension), ranked AS (PARTITION BY dimension ORDER BY loss_amount DESC, entity_id)
