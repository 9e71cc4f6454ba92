-- Expected result of consolidate_researchers, in DuckDB SQL over the lab tables registered as views.
WITH RECURSIVE r AS (
    SELECT user_id,
           nullif(lower(regexp_replace(nfc_normalize(email), '^\s+|\s+$', '', 'g')), '') AS address,
           CASE WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_STRPTIME(trim(signup_date), '%Y-%m-%d')
                WHEN regexp_full_match(trim(signup_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(replace(trim(signup_date), 'T', ' '), '%Y-%m-%d %H:%M:%S')
           END AS signup
    FROM researchers
),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM r a JOIN r b USING (address) WHERE a.user_id <> b.user_id),
reach AS (
    SELECT DISTINCT user_id AS a, user_id AS b FROM r
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
),
person AS (SELECT a AS user_id, min(b) AS person_id FROM reach GROUP BY a),
runs AS (
    SELECT person_id, count(*) AS n, avg(experiment_run_time) AS m
    FROM experiments JOIN person USING (user_id) GROUP BY person_id
)
SELECT person_id, list_sort(list(DISTINCT user_id)) AS user_ids,
       coalesce(list_sort(list(DISTINCT address) FILTER (WHERE address IS NOT NULL)), []) AS emails,
       min(signup) AS first_signup, any_value(n) AS experiment_count, any_value(m) AS avg_experiment_run_time
FROM r JOIN person USING (user_id) LEFT JOIN runs USING (person_id)
GROUP BY person_id
