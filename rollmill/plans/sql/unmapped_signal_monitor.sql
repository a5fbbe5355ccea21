-- unmapped_signal_monitor
SELECT s.device_id, s.signal_id, count(*) AS reading_count, min(s.event_timestamp) AS first_event_timestamp,
    max(s.event_timestamp) AS last_event_timestamp
FROM signals s
WHERE s.device_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM signal_master m WHERE m.device_id = s.device_id AND m.signal_id = s.signal_id)
GROUP BY 1, 2
