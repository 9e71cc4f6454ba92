-- Expected result of orphan_experiments, in DuckDB SQL over the lab tables registered as views.
WITH t AS (
    SELECT row_number() OVER () AS rid, * FROM experiments
), toks AS (
    SELECT rid, experiment_id, trim(unnest(string_split(experiment_compound_ids, ';'))) AS tok FROM t
), flags AS (
    SELECT rid, experiment_id, 'null_user' AS problem FROM t WHERE user_id IS NULL
    UNION ALL SELECT rid, experiment_id, 'unknown_user' FROM t WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM researchers)
    UNION ALL SELECT rid, experiment_id, 'null_list' FROM t WHERE experiment_compound_ids IS NULL
    UNION ALL SELECT DISTINCT rid, experiment_id, 'empty_token' FROM toks WHERE tok = ''
    UNION ALL SELECT DISTINCT rid, experiment_id, 'bad_token' FROM toks WHERE tok <> '' AND NOT regexp_full_match(tok, '[0-9]+')
    UNION ALL SELECT DISTINCT rid, experiment_id, 'unknown_compound' FROM toks
        WHERE regexp_full_match(tok, '[0-9]+') AND TRY_CAST(tok AS BIGINT) NOT IN (SELECT compound_id FROM compounds)
)
SELECT experiment_id, problem, count(*) AS rows FROM flags GROUP BY experiment_id, problem
