SELECT order_id, order_status,
       CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
            WHEN order_purchase_timestamp IS NULL
              OR order_delivered_customer_date IS NULL
              OR order_estimated_delivery_date IS NULL THEN 'missing_timestamp'
            WHEN c.customer_id IS NULL THEN 'unknown_customer'
            WHEN customer_state IS NULL THEN 'missing_state'
            WHEN order_delivered_customer_date < order_purchase_timestamp THEN 'negative_transit'
            WHEN order_estimated_delivery_date < order_purchase_timestamp THEN 'negative_lead'
       END AS reason
FROM shop_orders o
LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE reason IS NOT NULL
