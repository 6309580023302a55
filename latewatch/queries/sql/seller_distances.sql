-- uses: geocode_customers, geocode_sellers
-- Brute force: the distance from every customer position to every located seller.
SELECT customer_lat, customer_lng, seller_id, seller_state,
       2 * 6371.0088 * asin(least(1, sqrt(abs(
           pow(sin(radians(seller_lat - customer_lat) / 2), 2)
           + cos(radians(customer_lat)) * cos(radians(seller_lat)) * pow(sin(radians(seller_lng - customer_lng) / 2), 2)
       )))) AS km
FROM (SELECT DISTINCT customer_lat, customer_lng FROM geocode_customers), geocode_sellers
WHERE customer_lat + customer_lng IS NOT NULL AND seller_lat + seller_lng IS NOT NULL
