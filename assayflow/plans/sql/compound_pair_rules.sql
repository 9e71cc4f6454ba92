-- Expected result of compound_pair_rules, in DuckDB SQL over the lab tables registered as views.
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
),
e AS (SELECT count(*) AS n FROM cur),
n AS (SELECT compound_id, count(*) AS n FROM sets GROUP BY compound_id),
p AS (SELECT a.compound_id AS antecedent, b.compound_id AS consequent, count(*) AS together
      FROM sets a JOIN sets b ON a.experiment_id = b.experiment_id AND a.compound_id <> b.compound_id
      GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT antecedent, consequent, together, together / na.n AS confidence,
       (together / na.n) / (nb.n / e.n) AS lift
FROM p JOIN n na ON na.compound_id = antecedent JOIN n nb ON nb.compound_id = consequent, e
