-- Expected result of compound_adoption, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at
    FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
            experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
            started_at DESC NULLS LAST) = 1
),
raw AS (SELECT user_id, started_at, unnest(string_split(experiment_compound_ids, ';')) AS tok
        FROM cur WHERE user_id IS NOT NULL),
uses AS (SELECT user_id, started_at, TRY_CAST(trim(tok) AS BIGINT) AS compound_id FROM raw
         WHERE regexp_full_match(trim(tok), '[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL),
first AS (SELECT user_id, compound_id, min(started_at) AS f FROM uses GROUP BY 1, 2),
monthly AS (SELECT compound_id, CAST(date_trunc('month', f AT TIME ZONE 'UTC') AS DATE) AS month,
                   count(*) AS adopters FROM first GROUP BY 1, 2)
SELECT compound_id, month, adopters,
       sum(adopters) OVER (PARTITION BY compound_id ORDER BY month) AS total_adopters
FROM monthly
