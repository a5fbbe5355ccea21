-- late_arrival_monitor
WITH d AS (SELECT device_id, signal_id, (epoch_us(arrived_at) - epoch_us(event_timestamp)) / 1e6 AS delay
    FROM signals WHERE event_timestamp IS NOT NULL)
SELECT device_id, signal_id, count(*) AS reading_count, count(*) FILTER (WHERE delay > 60) AS late_count,
    count(*) FILTER (WHERE delay > 900) AS beyond_lookback_count, max(delay) AS max_delay_seconds
FROM d GROUP BY 1, 2
