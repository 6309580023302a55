-- uses: geo_by_zip, geo_by_state
SELECT party.*,
       coalesce(geolocation_lat, state_lat) AS customer_lat,
       coalesce(geolocation_lng, state_lng) AS customer_lng
FROM shop_customers party
LEFT JOIN geo_by_zip ON zip_code_prefix = customer_zip_code_prefix
LEFT JOIN geo_by_state ON state = customer_state
