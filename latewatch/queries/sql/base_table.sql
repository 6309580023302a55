-- uses: geocode_customers, nearest_seller
SELECT o.*, c.* EXCLUDE (customer_id),
       coalesce(n.distance_km, median(n.distance_km) OVER ()) AS distance_km,
       n.proxy_seller_id,
       coalesce(n.proxy_seller_state, 'UNK') AS proxy_seller_state,
       'Orders name no seller, so each distance is measured to the customer''s nearest seller.' AS distance_proxy_note
FROM shop_orders o
LEFT JOIN geocode_customers c ON c.customer_id = o.customer_id
LEFT JOIN nearest_seller n ON n.customer_id = o.customer_id
WHERE order_status = 'delivered'
