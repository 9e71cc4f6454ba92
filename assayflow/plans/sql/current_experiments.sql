-- Expected result of current_experiments, in DuckDB SQL over the lab tables registered as views.
SELECT experiment_id, user_id, experiment_compound_ids, experiment_run_time, started_at, ingested_at
FROM experiments
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
        experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST, started_at DESC NULLS LAST) = 1
