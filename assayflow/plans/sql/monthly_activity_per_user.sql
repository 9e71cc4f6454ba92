-- Expected result of monthly_activity_per_user, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at
    FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
            experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
            started_at DESC NULLS LAST) = 1
)
SELECT user_id, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS experiments,
       sum(experiment_run_time) AS total_run_time
FROM cur WHERE user_id IS NOT NULL GROUP BY 1, 2
