-- uses: saved_entries
SELECT run_id, saved_at, CASE WHEN results_json IS NULL THEN 'missing' ELSE 'malformed' END AS problem
FROM saved_entries
WHERE entries IS NULL
