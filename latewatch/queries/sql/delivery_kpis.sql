-- uses: usable_orders
SELECT count(*) AS orders, 100 * sum(is_delayed) / count(*) AS delayed_pct,
       avg(delay_days) AS avg_days, median(delay_days) AS median_days,
       printf('%.2f%%', delayed_pct) AS delayed_text, format('{:,}', count(*)) AS orders_text
FROM usable_orders
