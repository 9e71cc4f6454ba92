-- Expected result of mean_run_time_per_user, in DuckDB SQL over the lab tables registered as views.
SELECT user_id, avg(experiment_run_time) AS avg_experiment_run_time
FROM experiments WHERE user_id IS NOT NULL GROUP BY user_id
