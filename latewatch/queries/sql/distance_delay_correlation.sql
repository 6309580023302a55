-- uses: feature_table
SELECT period AS month, count(*) AS orders,
       CASE WHEN min(km) < max(km) AND count(DISTINCT delay_days) > 1 THEN corr(km, delay_days) END AS corr_transit,
       CASE WHEN min(km) < max(km) AND count(DISTINCT is_delayed) > 1 THEN corr(km, is_delayed) END AS corr_late,
       CASE WHEN min(km) < max(km) THEN 100 * regr_slope(delay_days, km) END AS days_per_100_km
FROM (SELECT unnest([month, 'ALL']) AS period, distance_km AS km, delay_days, is_delayed FROM feature_table)
WHERE km IS NOT NULL
GROUP BY period
