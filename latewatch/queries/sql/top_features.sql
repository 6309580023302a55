SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY item.importance DESC, item.feature)::INT AS rank,
       item.feature AS feature, item.importance AS importance
FROM (SELECT run_id, unnest(importances) AS item FROM saved_runs)
WHERE item.feature IS NOT NULL AND isfinite(item.importance)
QUALIFY rank <= 15
