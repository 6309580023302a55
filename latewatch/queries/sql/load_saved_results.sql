-- uses: saved_entries
SELECT run_id, "position", e ->> 'model_name' AS model_name, e ->> 'feature_set' AS feature_set,
       model_name || ' | ' || feature_set AS experiment,
       CASE WHEN bool_or(json_exists(e, 'threshold')) OVER run THEN (e ->> 'threshold')::DOUBLE
            WHEN bool_or(json_exists(e, 'decision_threshold')) OVER run THEN (e ->> 'decision_threshold')::DOUBLE
            ELSE 0.5
       END AS threshold,
       (e ->> 'accuracy')::DOUBLE AS accuracy, (e ->> 'precision')::DOUBLE AS "precision",
       (e ->> 'recall')::DOUBLE AS recall, (e ->> 'f1_score')::DOUBLE AS f1_score,
       (e ->> 'true_negative')::BIGINT AS true_negative, (e ->> 'false_positive')::BIGINT AS false_positive,
       (e ->> 'false_negative')::BIGINT AS false_negative, (e ->> 'true_positive')::BIGINT AS true_positive
FROM (SELECT run_id, unnest(entries) AS e, generate_subscripts(entries, 1)::INT AS "position" FROM saved_entries)
WINDOW run AS (PARTITION BY run_id)
