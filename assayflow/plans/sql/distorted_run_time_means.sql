-- Expected result of distorted_run_time_means, in DuckDB SQL over the lab tables registered as views.
WITH runs AS (
    SELECT user_id, experiment_run_time AS t FROM experiments WHERE user_id IS NOT NULL AND experiment_run_time IS NOT NULL
),
medians AS (SELECT user_id, median(t) AS m FROM runs WHERE t > 0 GROUP BY user_id),
marked AS (SELECT user_id, t, t <= 0 OR coalesce(t > 100 * m, false) AS odd FROM runs LEFT JOIN medians USING (user_id))
SELECT user_id, count(*) FILTER (WHERE odd) AS implausible_rows, avg(t) AS published_mean,
       avg(t) FILTER (WHERE NOT odd) AS plausible_mean
FROM marked GROUP BY user_id HAVING count(*) FILTER (WHERE odd) > 0
