-- Expected result of top_compounds_overall, in DuckDB SQL over the lab tables registered as views.
WITH raw AS (SELECT experiment_id, user_id, unnest(string_split(experiment_compound_ids, ';')) AS tok FROM experiments),
uses AS (
    SELECT experiment_id, user_id, TRY_CAST(trim(tok) AS BIGINT) AS compound_id
    FROM raw WHERE regexp_full_match(trim(tok), '[0-9]+') AND TRY_CAST(trim(tok) AS BIGINT) IS NOT NULL
),
r AS (SELECT compound_id, count(DISTINCT user_id) AS researchers FROM uses WHERE user_id IS NOT NULL GROUP BY compound_id),
top AS (SELECT CAST(row_number() OVER (ORDER BY researchers DESC, compound_id) AS INTEGER) AS rank, compound_id, researchers FROM r)
SELECT rank, top.compound_id, researchers, c.compound_name FROM top LEFT JOIN compounds c USING (compound_id) WHERE rank <= 100
