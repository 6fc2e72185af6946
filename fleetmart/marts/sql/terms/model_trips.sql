SELECT t.*, c.customer_segment, r.route_class
FROM trips t
JOIN loaded_customers c USING (customer_id)
JOIN loaded_routes r USING (route_id)
WHERE priority IN ('standard', 'express')
    AND cargo_type IN ('general', 'fragile', 'refrigerated')
    AND vehicle_type IN ('van', 'truck', 'refrigerated_truck')
    AND customer_segment IN ('small', 'medium', 'enterprise')
    AND route_class IN ('regional', 'interregional', 'long_haul')
