-- Expected result of compound_co_usage_by_month, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at
    FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
            experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
            started_at DESC NULLS LAST) = 1
),
raw AS (SELECT experiment_id, started_at, unnest(string_split(experiment_compound_ids, ';')) AS tok FROM cur),
sets AS (
    SELECT DISTINCT experiment_id, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month,
           TRY_CAST(trim(tok) AS BIGINT) AS compound_id
    FROM raw WHERE regexp_full_match(trim(tok), '[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
)
SELECT a.month, a.compound_id AS compound_a, b.compound_id AS compound_b, count(*) AS experiments
FROM sets a JOIN sets b ON a.experiment_id = b.experiment_id AND a.compound_id < b.compound_id
GROUP BY 1, 2, 3
