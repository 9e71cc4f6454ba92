-- Expected result of run_time_median_per_compound, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at
    FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
            experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
            started_at DESC NULLS LAST) = 1
),
raw AS (SELECT experiment_id, user_id, experiment_run_time, unnest(string_split(experiment_compound_ids, ';')) AS tok FROM cur),
sets AS (
    SELECT DISTINCT experiment_id, user_id, experiment_run_time, TRY_CAST(trim(tok) AS BIGINT) AS compound_id
    FROM raw WHERE regexp_full_match(trim(tok), '[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
)
SELECT compound_id, count(*) AS experiments, quantile_cont(experiment_run_time, 0.5) AS median_run_time
FROM sets GROUP BY compound_id
