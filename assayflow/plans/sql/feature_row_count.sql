-- Expected result of feature_row_count, in DuckDB SQL over the lab tables registered as views.
SELECT count(*) AS rows FROM (
WITH raw AS (
    SELECT user_id, experiment_id, unnest(string_split(experiment_compound_ids, ';')) AS tok
    FROM experiments WHERE user_id IS NOT NULL
),
uses AS (
    SELECT user_id, experiment_id, TRY_CAST(trim(tok) AS BIGINT) AS compound_id
    FROM raw WHERE regexp_full_match(trim(tok), '[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
),
counts AS (
    SELECT user_id, compound_id, count(*) AS occurrences FROM uses GROUP BY user_id, compound_id
),
picks AS (
    SELECT user_id, compound_id FROM counts
    QUALIFY occurrences = max(occurrences) OVER (PARTITION BY user_id)
),
stats AS (
    SELECT user_id, count(*) AS experiment_count, avg(experiment_run_time) AS avg_experiment_run_time
    FROM experiments WHERE user_id IS NOT NULL GROUP BY user_id
),
people AS (
    SELECT user_id, name, email,
           CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_STRPTIME(trim(signup_date), '%Y-%m-%d')
                WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(replace(trim(signup_date), 'T', ' '), '%Y-%m-%d %H:%M:%S')
           END AS signup_date
    FROM researchers
),
u AS (
    SELECT coalesce(p.user_id, s.user_id) AS user_id, p.name, p.email, p.signup_date,
           s.experiment_count, s.avg_experiment_run_time
    FROM people p FULL OUTER JOIN stats s ON p.user_id = s.user_id
),
pc AS (
    SELECT pk.user_id, coalesce(pk.compound_id, c.compound_id) AS compound_id,
           c.compound_name, c.compound_structure
    FROM picks pk FULL OUTER JOIN compounds c ON pk.compound_id = c.compound_id
)
SELECT coalesce(u.user_id, pc.user_id) AS user_id, u.name, u.email, u.signup_date,
       u.experiment_count, u.avg_experiment_run_time, pc.compound_id, pc.compound_name,
       pc.compound_structure
FROM u FULL OUTER JOIN pc ON u.user_id = pc.user_id
)
