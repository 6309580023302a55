-- uses: load_saved_results
WITH candidates AS (
    SELECT run_id, CASE WHEN NOT isnan(best_threshold) THEN best_threshold END AS saved,
           (SELECT first(threshold ORDER BY "position") FROM load_saved_results l
            WHERE l.run_id = r.run_id AND experiment = best_model_name) AS listed
    FROM saved_runs r
)
SELECT run_id, coalesce(saved, listed, 0.5) AS threshold,
       CASE WHEN saved IS NOT NULL THEN 'saved' WHEN listed IS NOT NULL THEN 'results' ELSE 'default' END AS source
FROM candidates
