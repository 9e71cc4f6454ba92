-- Expected result of split_compound_lists, in DuckDB SQL over the lab tables registered as views.
SELECT experiment_id, user_id, string_split(experiment_compound_ids, ';') AS tokens FROM experiments
