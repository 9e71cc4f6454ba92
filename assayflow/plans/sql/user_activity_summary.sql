-- Expected result of user_activity_summary, in DuckDB SQL over the lab tables registered as views.
WITH stats AS (
    SELECT user_id, count(*) AS experiment_count, avg(experiment_run_time) AS avg_experiment_run_time
    FROM experiments WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT coalesce(r.user_id, s.user_id) AS user_id, r.name, r.email, r.signup_date,
       s.experiment_count, s.avg_experiment_run_time
FROM researchers r FULL OUTER JOIN stats s ON r.user_id = s.user_id
