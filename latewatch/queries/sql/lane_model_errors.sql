-- uses: held_out_decisions, lane_orders
SELECT shipping_lane,
       count(*) FILTER (is_delayed = 0 AND called = 0) AS true_negative,
       count(*) FILTER (is_delayed = 0 AND called = 1) AS false_positive,
       count(*) FILTER (is_delayed = 1 AND called = 0) AS false_negative,
       count(*) FILTER (is_delayed = 1 AND called = 1) AS true_positive,
       true_positive / greatest(sum(called), 1) AS "precision",
       true_positive / greatest(sum(is_delayed), 1) AS recall,
       2 * true_positive / greatest(sum(called + is_delayed), 1) AS f1_score
FROM held_out_decisions
JOIN lane_orders USING (order_id, is_delayed)
WHERE rank = 1
GROUP BY shipping_lane
