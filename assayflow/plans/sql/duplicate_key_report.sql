-- Expected result of duplicate_key_report, in DuckDB SQL over the lab tables registered as views.
WITH r AS (SELECT 'researchers' AS table_name, user_id AS key_value, count(*) AS copies, count(DISTINCT (user_id, name, email, signup_date)) AS versions FROM researchers GROUP BY user_id),
c AS (SELECT 'compounds', compound_id, count(*), count(DISTINCT (compound_id, compound_name, compound_structure)) FROM compounds GROUP BY compound_id),
e AS (SELECT 'experiments', experiment_id, count(*), count(DISTINCT (experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at)) FROM experiments GROUP BY experiment_id),
x AS (SELECT 'experiment_changes', change_id, count(*), count(DISTINCT (change_id, experiment_id, op, user_id, experiment_compound_ids, experiment_run_time, started_at, changed_at, batch_no)) FROM experiment_changes GROUP BY change_id)
SELECT * FROM (SELECT * FROM r UNION ALL SELECT * FROM c UNION ALL SELECT * FROM e UNION ALL SELECT * FROM x) WHERE copies > 1
