-- uses: merge_order_updates
SELECT order_id, order_status, order_estimated_delivery_date,
       date_sub('microsecond', order_estimated_delivery_date, clock) / 86400e6 AS overdue_days
FROM (SELECT *, (SELECT max(updated_at) FROM order_updates) AS clock FROM merge_order_updates)
WHERE order_status IN ('created', 'approved', 'invoiced', 'processing', 'shipped') AND overdue_days > 0
