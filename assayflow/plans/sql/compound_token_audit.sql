-- Expected result of compound_token_audit, in DuckDB SQL over the lab tables registered as views.
WITH toks AS (SELECT unnest(string_split(experiment_compound_ids, ';')) AS token FROM experiments),
t AS (SELECT token, count(*) AS occurrences FROM toks GROUP BY token),
ids AS (SELECT token, CASE WHEN regexp_full_match(trim(token), '[0-9]+') THEN TRY_CAST(trim(token) AS BIGINT) END AS compound_id, occurrences FROM t)
SELECT token, compound_id, compound_id IS NOT NULL AND compound_id IN (SELECT compound_id FROM compounds) AS registered, occurrences FROM ids
