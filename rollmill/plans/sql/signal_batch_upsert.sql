-- signal_batch_upsert
SELECT device_id, signal_id, date_trunc('minute', event_timestamp) AS event_time_minute,
    max(value) AS max_value, min(value) AS min_value, max(batch_id) AS batch_id
FROM signals WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2, 3
