-- uses: feature_table
SELECT order_id, order_purchase_timestamp, order_approved_at, customer_zip_code_prefix, customer_city,
       proxy_seller_state, distance_km, distance_band, is_delayed
FROM feature_table
