-- ingest_run_metrics
SELECT *, coalesce(duration_seconds > 60, false) AS is_over_period
FROM (
    SELECT batch_id, count(*) AS file_count,
        count(*) FILTER (status = 'loaded') AS loaded_count,
        count(*) FILTER (status = 'failed') AS failed_count,
        count(*) FILTER (status = 'skipped') AS skipped_count,
        count(*) FILTER (status IS NULL OR status NOT IN ('loaded', 'failed', 'skipped')) AS unfinished_count,
        CAST(sum(row_count) FILTER (status = 'loaded') AS BIGINT) AS row_count,
        CAST(sum(file_size) FILTER (status = 'loaded') AS BIGINT) AS byte_count,
        CAST(date_diff('microsecond', min(started_at), max(loaded_at)) / 1e6 AS DECIMAL(18, 6)) AS duration_seconds,
        CAST(max(date_diff('microsecond', file_modified_at, loaded_at)) / 1e6 AS DECIMAL(18, 6)) AS max_lag_seconds
    FROM ingest_manifest
    GROUP BY batch_id
)
