-- uses: numeric_inputs, numeric_scaling, categorical_inputs, category_vocabulary
WITH scaled AS (
    SELECT order_id, split, feature, (coalesce(value, fill_value) - mean) / scale AS x
    FROM numeric_inputs LEFT JOIN numeric_scaling USING (feature)
), slots AS (
    SELECT order_id, list(slot ORDER BY slot) AS found
    FROM categorical_inputs i
    JOIN category_vocabulary v ON i.feature = v.feature AND coalesce(i.value = v.category, v.is_fill)
    GROUP BY ALL
)
SELECT order_id, split,
       max(x) FILTER (feature = 'promised_lead_days') AS promised_lead_days,
       max(x) FILTER (feature = 'purchase_hour') AS purchase_hour,
       max(x) FILTER (feature = 'is_holiday') AS is_holiday,
       max(x) FILTER (feature = 'is_weekend') AS is_weekend,
       max(x) FILTER (feature = 'distance_km') AS distance_km,
       max(x) FILTER (feature = 'seller_state_match') AS seller_state_match,
       max(x) FILTER (feature = 'customer_lat') AS customer_lat,
       max(x) FILTER (feature = 'customer_lng') AS customer_lng,
       coalesce(any_value(found), []) AS hot_slots
FROM scaled LEFT JOIN slots USING (order_id)
GROUP BY order_id, split
