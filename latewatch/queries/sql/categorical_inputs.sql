-- uses: model_inputs, chronological_split
SELECT order_id, split, unnest(range(6)) AS input_no,
       unnest(['day_of_week', 'month', 'customer_state',
               'proxy_seller_state', 'distance_band', 'route_pair']) AS feature,
       unnest([day_of_week, month, customer_state, proxy_seller_state, distance_band, route_pair]) AS value
FROM model_inputs
JOIN chronological_split USING (order_id)
