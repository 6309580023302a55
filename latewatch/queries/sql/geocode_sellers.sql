-- uses: geo_by_zip, geo_by_state
SELECT party.*,
       coalesce(geolocation_lat, state_lat) AS seller_lat,
       coalesce(geolocation_lng, state_lng) AS seller_lng
FROM shop_sellers party
LEFT JOIN geo_by_zip ON zip_code_prefix = seller_zip_code_prefix
LEFT JOIN geo_by_state ON state = seller_state
