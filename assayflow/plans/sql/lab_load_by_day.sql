-- Expected result of lab_load_by_day, in DuckDB SQL over the lab tables registered as views.
WITH cur AS (
    SELECT started_at AT TIME ZONE 'UTC' AS b, experiment_run_time AS m
    FROM (SELECT * FROM experiments
          QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY ingested_at DESC, user_id DESC NULLS LAST,
                  experiment_compound_ids COLLATE C DESC NULLS LAST, experiment_run_time DESC NULLS LAST,
                  started_at DESC NULLS LAST) = 1)
    WHERE experiment_run_time > 0
),
runs AS (SELECT b, b + least(m, 100000000) * INTERVAL 1 MINUTE AS e FROM cur),
days AS (
    SELECT unnest(generate_series(min(b)::DATE::TIMESTAMP, max(b)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS d FROM runs
),
overlap AS (
    SELECT d, greatest(b, d) AS f, least(e, d + INTERVAL 1 DAY) AS t, b >= d AS starts
    FROM days JOIN runs ON b < d + INTERVAL 1 DAY AND e > d
),
moments AS (
    SELECT d, instant, sum(sum(delta)) OVER (PARTITION BY d ORDER BY instant) AS running
    FROM (SELECT d, f AS instant, 1 AS delta FROM overlap UNION ALL SELECT d, t, -1 FROM overlap)
    GROUP BY d, instant
),
peaks AS (SELECT d, max(running) AS peak FROM moments GROUP BY d),
sums AS (SELECT d, count(*) FILTER (WHERE starts) AS started, sum(epoch_us(t) - epoch_us(f)) / 60000000.0 AS minutes FROM overlap GROUP BY d)
SELECT d::DATE AS day, coalesce(started, 0) AS started, coalesce(peak, 0)::BIGINT AS peak_running,
       coalesce(minutes, 0)::DOUBLE AS running_minutes
FROM days LEFT JOIN peaks USING (d) LEFT JOIN sums USING (d)
