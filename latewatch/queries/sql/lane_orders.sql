-- uses: feature_table
SELECT *, proxy_seller_state || ' -> ' || customer_state AS shipping_lane FROM feature_table
