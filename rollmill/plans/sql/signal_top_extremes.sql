-- signal_top_extremes
SELECT device_id, signal_id, CAST(rank AS INTEGER) AS rank, value, event_timestamp, batch_id FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY device_id, signal_id
        ORDER BY value DESC, event_timestamp ASC NULLS LAST, batch_id ASC) AS rank
    FROM signals WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND value IS NOT NULL
) WHERE rank <= 10
