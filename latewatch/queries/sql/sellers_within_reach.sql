-- uses: geocode_customers, seller_distances
SELECT customer_id, coalesce(near, 0) AS within_50_km, coalesce(farther, 0) AS within_150_km
FROM geocode_customers
LEFT JOIN (
    SELECT customer_lat, customer_lng, count(*) FILTER (km <= 50) AS near, count(*) FILTER (km <= 150) AS farther
    FROM seller_distances
    GROUP BY ALL
) USING (customer_lat, customer_lng)
WHERE customer_lat IS NOT NULL AND customer_lng IS NOT NULL
