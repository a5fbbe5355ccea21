-- lake_file_inventory
SELECT source_file, count(*) AS row_count,
    count(DISTINCT (COALESCE(device_id, chr(0)) || chr(1) || COALESCE(signal_id, chr(0)), device_id IS NULL, signal_id IS NULL)) AS pair_count,
    min(event_timestamp) AS first_event_timestamp, max(event_timestamp) AS last_event_timestamp,
    min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at, count(DISTINCT batch_id) AS batch_count
FROM signals GROUP BY 1
