-- uses: usable_orders
WITH pool AS (
    SELECT count(*) AS n, count(*) FILTER (is_delayed = 1) AS late, (n + 4) // 5 AS held FROM usable_orders
), without_test AS (
    SELECT p.n - p.held AS n, p.late - (2 * p.held * p.late + p.n) // greatest(2 * p.n, 1) AS late,
           (p.n - p.held + 4) // 5 AS held
    FROM pool p
), train AS (
    SELECT p.n - p.held AS n, p.late - (2 * p.held * p.late + p.n) // greatest(2 * p.n, 1) AS late FROM without_test p
)
SELECT 0 AS is_delayed, n - late AS orders, n / nullif(2 * (n - late), 0) AS balanced_weight, 1e0 AS boosting_weight
FROM train
UNION ALL
SELECT 1, late, n / nullif(2 * late, 0), (n - late) / greatest(late, 1) FROM train
