WITH parties AS (
    SELECT 'customer' AS entity, customer_state AS given_state, customer_zip_code_prefix AS zip FROM shop_customers
    UNION ALL
    SELECT 'seller', seller_state, seller_zip_code_prefix FROM shop_sellers
), checked AS (
    SELECT *, EXISTS (SELECT 1 FROM geolocation WHERE geolocation_zip_code_prefix = zip) AS known FROM parties
)
SELECT entity, coalesce(given_state, 'UNK') AS state, count(*) AS row_count, count(*) FILTER (known) AS matched,
       100 * avg(known::INT) AS coverage_pct, count(DISTINCT zip) FILTER (NOT known) AS unknown_zips
FROM checked
GROUP BY ALL
