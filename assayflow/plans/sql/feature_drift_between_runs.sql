-- Expected result of feature_drift_between_runs, in DuckDB SQL over the lab tables registered as views.
WITH b AS (
    SELECT user_id, count(*) AS c, avg(experiment_run_time) AS m FROM experiments
    WHERE user_id IS NOT NULL AND ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY user_id
), a AS (
    SELECT user_id, count(*) AS c, avg(experiment_run_time) AS m FROM experiments
    WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT coalesce(b.user_id, a.user_id) AS user_id, b.c AS count_before, a.c AS count_after,
       b.m AS mean_before, a.m AS mean_after
FROM b FULL OUTER JOIN a ON b.user_id = a.user_id
WHERE b.c IS DISTINCT FROM a.c OR b.m IS DISTINCT FROM a.m
