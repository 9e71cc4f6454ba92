-- Expected result of apply_experiment_changes, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at
    FROM experiments
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
            experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
            started_at DESC NULLS LAST) = 1
),
ch AS (
    SELECT * FROM experiment_changes
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(ch.experiment_id, cur.experiment_id) AS experiment_id,
       CASE WHEN ch.experiment_id IS NULL THEN cur.user_id ELSE ch.user_id END AS user_id,
       CASE WHEN ch.experiment_id IS NULL THEN cur.experiment_compound_ids ELSE ch.experiment_compound_ids END AS experiment_compound_ids,
       CASE WHEN ch.experiment_id IS NULL THEN cur.experiment_run_time ELSE ch.experiment_run_time END AS experiment_run_time,
       CASE WHEN ch.experiment_id IS NULL THEN cur.started_at ELSE ch.started_at END AS started_at
FROM cur FULL OUTER JOIN ch ON cur.experiment_id = ch.experiment_id
WHERE ch.op IS NULL OR ch.op <> 'delete'
