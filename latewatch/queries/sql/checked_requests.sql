WITH filled AS (
    SELECT DISTINCT * REPLACE (
        coalesce(promised_lead_days, 12) AS promised_lead_days, coalesce(purchase_hour, 12) AS purchase_hour,
        coalesce(is_holiday, 0) AS is_holiday, coalesce(day_of_week, 'Monday') AS day_of_week,
        coalesce(month_name, 'Jan') AS month_name,
        regexp_replace(coalesce(seller_city, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS seller_city
    )
    FROM scenario_requests
), any_year AS (SELECT DATE '2024-01-01' + unnest(range(366))::INT AS d)
SELECT *,
       CASE WHEN NOT isfinite(promised_lead_days) OR promised_lead_days < 0 THEN 'promised_lead_days'
            WHEN purchase_hour NOT BETWEEN 0 AND 23 THEN 'purchase_hour'
            WHEN is_holiday NOT IN (0, 1) THEN 'is_holiday'
            WHEN day_of_week NOT IN (SELECT dayname(d) FROM any_year) THEN 'day_of_week'
            WHEN month_name NOT IN (SELECT strftime(d, '%b') FROM any_year) THEN 'month_name'
            WHEN coalesce(customer_state, '') = '' THEN 'customer_state'
       END AS problem,
       try_cast(regexp_replace(customer_zip_prefix, '[^0-9]', '', 'g') AS BIGINT) AS customer_zip,
       try_cast(regexp_replace(seller_zip_prefix, '[^0-9]', '', 'g') AS BIGINT) AS seller_zip,
       lower(seller_city) AS city_key
FROM filled
