-- signal_watermark_rollup
WITH per_batch AS (SELECT batch_id, max(event_timestamp) AS bmax FROM signals GROUP BY 1),
marks AS (
    SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS watermark
    FROM per_batch
)
SELECT device_id, signal_id, date_trunc('minute', s.event_timestamp) AS event_time_minute,
    max(value) AS max_value, min(value) AS min_value, avg(value) AS avg_value, count(*) AS record_count
FROM signals s JOIN marks m ON s.batch_id = m.batch_id
WHERE s.device_id IS NOT NULL AND s.signal_id IS NOT NULL AND s.event_timestamp IS NOT NULL
  AND (m.watermark IS NULL OR date_trunc('minute', s.event_timestamp) + INTERVAL 1 MINUTE > m.watermark)
GROUP BY 1, 2, 3
