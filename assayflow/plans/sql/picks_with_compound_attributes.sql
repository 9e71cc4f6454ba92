-- Expected result of picks_with_compound_attributes, in DuckDB SQL over the lab tables registered as views.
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
)
SELECT pk.user_id, coalesce(pk.compound_id, c.compound_id) AS compound_id, c.compound_name, c.compound_structure
FROM picks pk FULL OUTER JOIN compounds c ON pk.compound_id = c.compound_id
