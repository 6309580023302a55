SELECT order_id,
       dayname(bought) AS day_of_week,
       strftime(bought, '%b') AS month,
       date_part('month', bought)::INT AS month_num,
       hour(bought)::INT AS purchase_hour,
       (isodow(bought) >= 6)::INT AS is_weekend,
       CASE WHEN bought IS NOT NULL THEN
           (EXISTS (SELECT 1 FROM holiday_calendar WHERE holiday_date = bought::DATE AND holiday_state IS NULL))::INT
       END AS is_holiday
FROM (SELECT order_id, order_purchase_timestamp AS bought FROM shop_orders)
