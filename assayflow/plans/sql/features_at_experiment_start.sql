-- Expected result of features_at_experiment_start, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT * FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
            experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
            started_at DESC NULLS LAST) = 1
),
own AS (SELECT * FROM cur WHERE user_id IS NOT NULL),
prior AS (
    SELECT o.experiment_id, count(e.user_id) AS n, avg(e.experiment_run_time) AS m
    FROM own o LEFT JOIN experiments e ON e.user_id = o.user_id AND e.ingested_at < o.started_at
    GROUP BY o.experiment_id
),
used AS (
    SELECT DISTINCT user_id, ingested_at, TRY_CAST(trim(tok) AS BIGINT) AS compound_id
    FROM (SELECT user_id, ingested_at, unnest(string_split(experiment_compound_ids, ';')) AS tok FROM experiments)
    WHERE regexp_full_match(trim(tok), '[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
),
wanted AS (
    SELECT DISTINCT experiment_id, user_id, started_at, TRY_CAST(trim(tok) AS BIGINT) AS compound_id
    FROM (SELECT experiment_id, user_id, started_at, unnest(string_split(experiment_compound_ids, ';')) AS tok FROM own)
    WHERE regexp_full_match(trim(tok), '[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
),
fresh AS (
    SELECT experiment_id, count(*) AS n FROM wanted w
    WHERE NOT EXISTS (SELECT 1 FROM used u WHERE u.user_id = w.user_id AND u.compound_id = w.compound_id
                      AND u.ingested_at < w.started_at)
    GROUP BY experiment_id
)
SELECT o.experiment_id, o.user_id, o.started_at, o.experiment_run_time, p.n AS prior_experiments,
       p.m AS prior_avg_run_time, coalesce(f.n, 0) AS new_compounds
FROM own o JOIN prior p USING (experiment_id) LEFT JOIN fresh f USING (experiment_id)
