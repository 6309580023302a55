-- uses: feature_table
SELECT (SELECT coalesce(list(month ORDER BY month_num), [])
        FROM (SELECT DISTINCT month, month_num FROM feature_table)) AS months,
       (SELECT coalesce(list(day_of_week ORDER BY day_num), [])
        FROM (SELECT DISTINCT day_of_week, isodow(order_purchase_timestamp) AS day_num FROM feature_table)) AS weekdays,
       coalesce(list_sort(list(DISTINCT customer_state)), []) AS customer_states,
       coalesce(list_sort(list(DISTINCT proxy_seller_state)), []) AS seller_states,
       max(distance_km) AS max_distance_km
FROM feature_table
