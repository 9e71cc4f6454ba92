-- Expected result of compound_lists_per_user, in DuckDB SQL over the lab tables registered as views.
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
)
SELECT user_id, list({'compound_id': compound_id, 'occurrences': occurrences} ORDER BY compound_id) AS compounds
FROM counts GROUP BY user_id
