-- Expected result of quarterly_retention, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at
    FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
            experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
            started_at DESC NULLS LAST) = 1
),
uq AS (
    SELECT DISTINCT user_id, CAST(date_trunc('quarter', started_at AT TIME ZONE 'UTC') AS DATE) AS quarter
    FROM cur WHERE user_id IS NOT NULL
),
f AS (SELECT user_id, min(quarter) AS first_q FROM uq GROUP BY user_id),
m AS (SELECT max(quarter) AS last_q FROM uq)
SELECT a.quarter, count(*) AS active,
       count(*) FILTER (WHERE f.first_q = a.quarter) AS new,
       CASE WHEN a.quarter <> m.last_q THEN count(*) FILTER (WHERE n.user_id IS NOT NULL) END AS retained,
       CASE WHEN a.quarter <> m.last_q THEN count(*) FILTER (WHERE n.user_id IS NULL) END AS churned
FROM uq a
JOIN f ON f.user_id = a.user_id
LEFT JOIN uq n ON n.user_id = a.user_id AND n.quarter = CAST(a.quarter + INTERVAL 3 MONTH AS DATE)
CROSS JOIN m
GROUP BY a.quarter, m.last_q
