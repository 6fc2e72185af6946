SELECT sum(t.net_revenue) AS net_revenue,
    sum(cost) AS delivery_cost,
    sum(profit) AS delivery_profit,
    count(*) FILTER (t.delivered) AS delivered,
    count(*) FILTER (t.failed) AS failed,
    count(*) FILTER (t.cancelled) AS cancelled,
    count(*) FILTER (profit < 0) AS loss_making,
    avg(on_time::INT) AS otd
FROM trips t
