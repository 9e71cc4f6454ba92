-- Expected result of late_arrival_report, in DuckDB SQL over the lab tables registered as views.
SELECT CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(started_at) > 86400000000) AS late_rows,
       max(CAST(floor((epoch_us(ingested_at) - epoch_us(started_at)) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM experiments GROUP BY 1
