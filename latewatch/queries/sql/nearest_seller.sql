-- uses: geocode_customers, seller_distances
SELECT customer_id, best.seller_id AS proxy_seller_id, best.seller_state AS proxy_seller_state, best.km AS distance_km
FROM geocode_customers
LEFT JOIN (
    SELECT customer_lat, customer_lng, min(struct_pack(km, seller_id, seller_state)) AS best
    FROM seller_distances
    GROUP BY ALL
) USING (customer_lat, customer_lng)
