-- signal_reading_dedup
SELECT device_id, signal_id, event_timestamp, value, count(*) AS copies, min(batch_id) AS first_batch_id,
    min(arrived_at) AS first_arrived_at, arg_min(source_file, (arrived_at, source_file)) AS first_source_file
FROM signals GROUP BY 1, 2, 3, 4
