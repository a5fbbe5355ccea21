-- signal_gap_detection
WITH t AS (SELECT DISTINCT device_id, signal_id, event_timestamp FROM signals WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND event_timestamp IS NOT NULL),
p AS (SELECT *, LAG(event_timestamp) OVER (PARTITION BY device_id, signal_id ORDER BY event_timestamp) AS gap_start FROM t)
SELECT device_id, signal_id, gap_start, event_timestamp AS gap_end,
    (epoch_us(event_timestamp) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND (epoch_us(event_timestamp) - epoch_us(gap_start)) / 1e6 > 300
