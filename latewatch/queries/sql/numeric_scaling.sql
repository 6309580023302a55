-- uses: numeric_inputs
WITH filled AS (
    SELECT *, median(value) OVER (PARTITION BY feature) AS fill_value, coalesce(value, fill_value) AS x
    FROM numeric_inputs
    WHERE split = 'train'
)
SELECT feature, count(*) - count(value) AS missing, fill_value, avg(x) AS mean,
       CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS scale
FROM filled
WHERE fill_value IS NOT NULL
GROUP BY feature, fill_value
