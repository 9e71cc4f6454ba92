-- Expected result of experiment_count_per_user, in DuckDB SQL over the lab tables registered as views.
SELECT user_id, count(*) AS experiment_count
FROM experiments WHERE user_id IS NOT NULL GROUP BY user_id
