-- signal_hourly_rollup
SELECT device_id, signal_id, date_trunc('hour', event_timestamp) AS hour, count(*) AS reading_count,
    count(value) AS value_count, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM signals WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2, 3
