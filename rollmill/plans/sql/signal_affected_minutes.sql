-- signal_affected_minutes
SELECT batch_id, device_id, signal_id, date_trunc('minute', event_timestamp) AS event_time_minute, count(*) AS reading_count
FROM signals WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2, 3, 4
