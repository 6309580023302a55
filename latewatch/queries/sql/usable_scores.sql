-- uses: usable_orders
SELECT DISTINCT score_log.*, is_delayed
FROM score_log
JOIN usable_orders USING (order_id)
WHERE probability BETWEEN 0 AND 1 AND NOT isnan(probability)
