SELECT run_id, saved_at, results_json,
       CASE WHEN json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]')
       END AS entries
FROM (SELECT *, try_cast(results_json AS JSON) AS document FROM saved_runs)
