-- signal_daily_completeness
SELECT device_id, signal_id, CAST(event_timestamp AS DATE) AS day,
    count(DISTINCT date_trunc('minute', event_timestamp)) AS minutes_with_data,
    count(DISTINCT date_trunc('minute', event_timestamp)) / 1440 AS coverage
FROM signals WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND event_timestamp IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2, 3
