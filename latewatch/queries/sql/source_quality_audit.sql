WITH cells (table_name, column_name, is_missing, is_invalid) AS (
    SELECT 'shop_orders',
           unnest(['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_approved_at',
                   'order_delivered_carrier_date', 'order_delivered_customer_date', 'order_estimated_delivery_date']),
           unnest([order_id IS NULL, customer_id IS NULL, order_status IS NULL, order_purchase_timestamp IS NULL,
                   order_approved_at IS NULL, order_delivered_carrier_date IS NULL,
                   order_delivered_customer_date IS NULL, order_estimated_delivery_date IS NULL]),
           unnest([false, NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id), false, false,
                   order_approved_at < order_purchase_timestamp,
                   order_delivered_carrier_date < order_purchase_timestamp,
                   order_delivered_customer_date < order_purchase_timestamp,
                   order_estimated_delivery_date < order_purchase_timestamp])
    FROM shop_orders o
    UNION ALL
    SELECT 'shop_customers',
           unnest(['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']),
           unnest([customer_id IS NULL, customer_unique_id IS NULL, customer_zip_code_prefix IS NULL,
                   customer_city IS NULL, customer_state IS NULL]),
           unnest([false, false,
                   NOT EXISTS (SELECT 1 FROM geolocation WHERE geolocation_zip_code_prefix = customer_zip_code_prefix),
                   false, NOT EXISTS (SELECT 1 FROM geolocation WHERE geolocation_state = customer_state)])
    FROM shop_customers
    UNION ALL
    SELECT 'shop_sellers',
           unnest(['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state']),
           unnest([seller_id IS NULL, seller_zip_code_prefix IS NULL, seller_city IS NULL, seller_state IS NULL]),
           unnest([false,
                   NOT EXISTS (SELECT 1 FROM geolocation WHERE geolocation_zip_code_prefix = seller_zip_code_prefix),
                   false, NOT EXISTS (SELECT 1 FROM geolocation WHERE geolocation_state = seller_state)])
    FROM shop_sellers
    UNION ALL
    SELECT 'geolocation',
           unnest(['geolocation_zip_code_prefix', 'geolocation_lat', 'geolocation_lng',
                   'geolocation_city', 'geolocation_state']),
           unnest([geolocation_zip_code_prefix IS NULL, isfinite(geolocation_lat) IS NOT TRUE,
                   isfinite(geolocation_lng) IS NOT TRUE, geolocation_city IS NULL, geolocation_state IS NULL]),
           unnest([false, abs(geolocation_lat) > 90, abs(geolocation_lng) > 180, false, false])
    FROM geolocation
)
SELECT table_name, column_name, count(is_missing) AS row_count, count(*) FILTER (is_missing) AS missing,
       count(*) FILTER (is_invalid AND NOT is_missing) AS invalid
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('shop_orders', 'shop_customers', 'shop_sellers', 'geolocation')
GROUP BY ALL
