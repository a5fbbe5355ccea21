-- signal_lookback_refresh
WITH span AS (
    SELECT
        CASE WHEN min(arrived_at) = date_trunc('minute', min(arrived_at)) THEN min(arrived_at)
             ELSE date_trunc('minute', min(arrived_at)) + INTERVAL 1 MINUTE END AS first_run,
        date_trunc('minute', max(arrived_at) + INTERVAL 16 MINUTE) AS last_run
    FROM signals
),
r AS (
    SELECT s.*, date_trunc('minute', s.event_timestamp) AS event_time_minute,
        least(date_trunc('minute', s.event_timestamp) + INTERVAL 15 MINUTE, span.last_run) AS run, span.first_run
    FROM signals s, span
    WHERE s.device_id IS NOT NULL AND s.signal_id IS NOT NULL AND s.event_timestamp IS NOT NULL
)
SELECT device_id, signal_id, event_time_minute, max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value,
    CAST(count(*) AS INTEGER) AS record_count, min(event_timestamp) AS first_event_timestamp,
    max(event_timestamp) AS last_event_timestamp, max(batch_id) AS latest_batch_id, max(run) AS updated_at
FROM r
WHERE run >= first_run AND run >= event_time_minute + INTERVAL 1 MINUTE AND arrived_at <= run
GROUP BY 1, 2, 3
