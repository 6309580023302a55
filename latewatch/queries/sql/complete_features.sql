-- uses: typical_order
SELECT DISTINCT scenario_id, purchase_hour, customer_state, typical_order.*, 0 AS parcel_count
FROM scenario_requests, typical_order
