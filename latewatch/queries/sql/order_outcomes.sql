-- uses: usable_orders
SELECT order_id, customer_state, delay_days, late_days_vs_estimate, promised_lead_days, is_delayed FROM usable_orders
