-- Expected result of signup_cohort_activity, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at
    FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
            experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
            started_at DESC NULLS LAST) = 1
),
people AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_STRPTIME(trim(signup_date), '%Y-%m-%d')
                WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(replace(trim(signup_date), 'T', ' '), '%Y-%m-%d %H:%M:%S')
           END AS s
    FROM researchers
), cohort AS (SELECT user_id, CAST(date_trunc('month', min(s)) AS DATE) AS cohort_month FROM people WHERE s IS NOT NULL GROUP BY user_id)
SELECT cohort_month, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS activity_month,
       count(DISTINCT cur.user_id) AS active_users, count(*) AS experiments
FROM cur JOIN cohort ON cur.user_id = cohort.user_id GROUP BY 1, 2
