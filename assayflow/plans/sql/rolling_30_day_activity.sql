-- Expected result of rolling_30_day_activity, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at
    FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
            experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
            started_at DESC NULLS LAST) = 1
),
d AS (SELECT user_id, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS experiments_day FROM cur WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT a.user_id, a.day, a.experiments_day, sum(b.experiments_day) AS experiments_30d
FROM d a JOIN d b ON a.user_id = b.user_id AND b.day BETWEEN a.day - INTERVAL 29 DAY AND a.day
GROUP BY a.user_id, a.day, a.experiments_day
