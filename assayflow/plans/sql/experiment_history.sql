-- Expected result of experiment_history, in DuckDB SQL over the lab tables registered as views.
WITH versions AS (
    SELECT * FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id, ingested_at ORDER BY user_id DESC NULLS LAST,
        experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST, started_at DESC NULLS LAST) = 1
), changes AS (
    SELECT *, row_number() OVER w = 1 OR user_id IS DISTINCT FROM lag(user_id) OVER w
        OR experiment_compound_ids IS DISTINCT FROM lag(experiment_compound_ids) OVER w
        OR experiment_run_time IS DISTINCT FROM lag(experiment_run_time) OVER w OR started_at IS DISTINCT FROM lag(started_at) OVER w AS changed
    FROM versions WINDOW w AS (PARTITION BY experiment_id ORDER BY ingested_at)
)
SELECT experiment_id, ingested_at AS valid_from, lead(ingested_at) OVER (PARTITION BY experiment_id ORDER BY ingested_at) AS valid_to,
    user_id, experiment_compound_ids, experiment_run_time, started_at
FROM changes WHERE changed
