-- Expected result of list_quality_by_month, in DuckDB SQL over the lab tables registered as views.
WITH t AS (
    SELECT row_number() OVER () AS rid, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month,
           experiment_compound_ids
    FROM experiments
), toks AS (
    SELECT rid, trim(unnest(string_split(experiment_compound_ids, ';'))) AS tok FROM t
), per_row AS (
    SELECT rid,
           bool_or(tok = '') AS has_empty,
           bool_or(tok <> '' AND NOT regexp_full_match(tok, '[0-9]+')) AS has_bad,
           bool_or(regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL
                   AND TRY_CAST(tok AS BIGINT) NOT IN (SELECT compound_id FROM compounds)) AS has_unregistered
    FROM toks GROUP BY rid
)
SELECT month, count(*) AS rows,
       count(*) FILTER (WHERE experiment_compound_ids IS NULL) AS null_list,
       count(*) FILTER (WHERE coalesce(has_empty, false)) AS empty_token,
       count(*) FILTER (WHERE coalesce(has_bad, false)) AS bad_token,
       count(*) FILTER (WHERE coalesce(has_unregistered, false)) AS unregistered
FROM t LEFT JOIN per_row USING (rid)
GROUP BY month
