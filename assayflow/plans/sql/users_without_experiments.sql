-- Expected result of users_without_experiments, in DuckDB SQL over the lab tables registered as views.
SELECT DISTINCT user_id FROM researchers
WHERE user_id NOT IN (SELECT user_id FROM experiments WHERE user_id IS NOT NULL)
