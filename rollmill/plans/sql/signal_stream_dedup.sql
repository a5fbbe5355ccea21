-- signal_stream_dedup
WITH per_batch AS (SELECT batch_id, max(event_timestamp) AS bmax FROM signals GROUP BY 1),
marks AS (
    SELECT batch_id, max(bmax) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 15 MINUTE AS watermark
    FROM per_batch
),
kept AS (
    SELECT s.*, ROW_NUMBER() OVER (PARTITION BY device_id, signal_id, event_timestamp, value ORDER BY s.batch_id, source_file) AS rn
    FROM signals s JOIN marks m ON s.batch_id = m.batch_id
    WHERE s.event_timestamp IS NOT NULL AND (m.watermark IS NULL OR s.event_timestamp >= m.watermark)
)
SELECT device_id, signal_id, event_timestamp, value, batch_id, source_file, arrived_at FROM kept WHERE rn = 1
