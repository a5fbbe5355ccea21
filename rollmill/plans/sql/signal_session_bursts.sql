-- signal_session_bursts
WITH r AS (
    SELECT device_id, signal_id, event_timestamp, value,
        LAG(event_timestamp) OVER (PARTITION BY device_id, signal_id ORDER BY event_timestamp) AS prev
    FROM signals WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND event_timestamp IS NOT NULL
),
s AS (
    SELECT *, sum(CASE WHEN prev IS NULL OR event_timestamp >= prev + INTERVAL 30 SECOND THEN 1 ELSE 0 END)
        OVER (PARTITION BY device_id, signal_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS sid
    FROM r
)
SELECT device_id, signal_id, min(event_timestamp) AS session_start, max(event_timestamp) + INTERVAL 30 SECOND AS session_end,
    count(*) AS reading_count, avg(value) AS mean_value
FROM s GROUP BY device_id, signal_id, sid
