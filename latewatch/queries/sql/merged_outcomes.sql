-- uses: merge_order_updates
SELECT merge_order_updates.*, customer_state,
       date_sub('microsecond', order_purchase_timestamp, order_delivered_customer_date) AS transit_micros,
       date_sub('microsecond', order_estimated_delivery_date, order_delivered_customer_date) AS late_micros,
       transit_micros / 86400e6 AS delay_days,
       late_micros / 86400e6 AS late_days_vs_estimate,
       (transit_micros - late_micros) / 86400e6 AS promised_lead_days,
       (late_micros > 0)::INT AS is_delayed
FROM merge_order_updates
JOIN shop_customers USING (customer_id)
WHERE order_status = 'delivered' AND customer_state IS NOT NULL AND delay_days >= 0 AND promised_lead_days >= 0
