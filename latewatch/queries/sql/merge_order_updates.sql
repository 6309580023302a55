SELECT * EXCLUDE (update_id, updated_at, received_at), update_id AS last_update_id, updated_at AS last_updated_at
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, NULL, NULL FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM order_updates)
