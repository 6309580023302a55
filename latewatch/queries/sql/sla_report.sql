-- uses: usable_orders
WITH due AS (
    SELECT customer_state, order_estimated_delivery_date, is_delayed, delay_days FROM usable_orders
    UNION ALL
    SELECT customer_state, order_estimated_delivery_date, NULL, NULL
    FROM shop_orders JOIN shop_customers USING (customer_id)
    WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped')
      AND customer_state IS NOT NULL AND order_estimated_delivery_date >= order_purchase_timestamp
), months AS (
    SELECT customer_state, date_trunc('month', order_estimated_delivery_date)::DATE AS due_month,
           count(*) AS due_orders,
           count(*) FILTER (is_delayed = 1) AS late_orders,
           count(*) FILTER (is_delayed IS NULL) AS open_orders,
           100 * (late_orders + open_orders) / due_orders AS breach_pct,
           avg(delay_days) AS avg_days, median(delay_days) AS median_days
    FROM due
    WHERE order_estimated_delivery_date < TIMESTAMP '2025-01-01'
    GROUP BY 1, 2
)
SELECT m.* EXCLUDE (avg_days, median_days), m.breach_pct - earlier.breach_pct AS change_on_year,
       m.avg_days, m.median_days,
       printf('%.2f', m.avg_days) AS avg_days_text, printf('%.2f', m.median_days) AS median_days_text
FROM months m
LEFT JOIN months earlier
       ON earlier.customer_state = m.customer_state AND earlier.due_month + INTERVAL 1 YEAR = m.due_month
