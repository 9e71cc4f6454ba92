-- Expected result of compound_usage_totals, in DuckDB SQL over the lab tables registered as views.
WITH raw AS (SELECT experiment_id, user_id, unnest(string_split(experiment_compound_ids, ';')) AS tok FROM experiments),
uses AS (
    SELECT experiment_id, user_id, TRY_CAST(trim(tok) AS BIGINT) AS compound_id
    FROM raw WHERE regexp_full_match(trim(tok), '[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
)
SELECT compound_id, count(*) AS occurrences, count(DISTINCT experiment_id) AS experiments,
       count(DISTINCT user_id) AS researchers, compound_id IN (SELECT compound_id FROM compounds) AS registered
FROM uses GROUP BY compound_id
