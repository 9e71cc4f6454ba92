-- Expected result of policy_disagreements, in DuckDB SQL over the lab tables registered as views.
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
fr AS (SELECT user_id, compound_id FROM counts QUALIFY occurrences = max(occurrences) OVER (PARTITION BY user_id)),
lg AS (SELECT user_id, compound_id FROM counts
       QUALIFY max(occurrences) OVER (PARTITION BY user_id) = 1
            OR CAST(compound_id AS VARCHAR) = min(CAST(compound_id AS VARCHAR)) OVER (PARTITION BY user_id)),
fl AS (SELECT user_id, list(compound_id ORDER BY compound_id) AS frequent_ids FROM fr GROUP BY user_id),
ll AS (SELECT user_id, list(compound_id ORDER BY compound_id) AS legacy_ids FROM lg GROUP BY user_id)
SELECT fl.user_id, fl.frequent_ids, ll.legacy_ids FROM fl JOIN ll USING (user_id)
WHERE fl.frequent_ids <> ll.legacy_ids
