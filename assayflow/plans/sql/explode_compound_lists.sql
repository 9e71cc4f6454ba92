-- Expected result of explode_compound_lists, in DuckDB SQL over the lab tables registered as views.
SELECT experiment_id, user_id, CAST(generate_subscripts(string_split(experiment_compound_ids, ';'), 1) AS INTEGER) AS position,
       unnest(string_split(experiment_compound_ids, ';')) AS token, experiment_run_time
FROM experiments WHERE experiment_compound_ids IS NOT NULL
UNION ALL
SELECT experiment_id, user_id, NULL, NULL, experiment_run_time FROM experiments WHERE experiment_compound_ids IS NULL
