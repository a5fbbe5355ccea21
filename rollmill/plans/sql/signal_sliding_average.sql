-- signal_sliding_average
WITH r AS (
    SELECT device_id, signal_id, value, date_trunc('minute', event_timestamp) - INTERVAL (k) MINUTE AS window_start
    FROM signals, range(0, 5) AS t(k)
    WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND event_timestamp IS NOT NULL AND value IS NOT NULL
)
SELECT device_id, signal_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS value_count, avg(value) AS mean_value
FROM r GROUP BY 1, 2, 3
