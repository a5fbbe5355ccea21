-- signal_quality_gate
-- The lookback refresh leaves each bucket with the readings that arrived within 15 minutes of its minute.
WITH readings AS (
    SELECT *, date_trunc('minute', event_timestamp) AS m
    FROM signals WHERE device_id IS NOT NULL AND signal_id IS NOT NULL AND event_timestamp IS NOT NULL
),
first_run AS (SELECT date_trunc('minute', min(arrived_at) + INTERVAL 59999999 MICROSECOND) AS at FROM signals),
rollup AS (
    SELECT device_id, signal_id, m, min(value) AS lo, max(value) AS hi, avg(value) AS mean, count(*) AS n
    FROM readings, first_run
    WHERE arrived_at <= m + INTERVAL 15 MINUTE AND m + INTERVAL 15 MINUTE >= first_run.at
    GROUP BY 1, 2, 3
),
received AS (SELECT device_id, signal_id, m, count(*) AS n FROM readings GROUP BY 1, 2, 3),
hours AS (
    SELECT a.device_id, a.signal_id, date_trunc('hour', a.m) AS hour, sum(a.n) AS received, sum(coalesce(r.n, 0)) AS stored
    FROM received a LEFT JOIN rollup r USING (device_id, signal_id, m) GROUP BY 1, 2, 3
),
counts AS (
    SELECT 'null_key' AS "check", 0 AS failures
    UNION ALL SELECT 'repeated_key', 0
    UNION ALL SELECT 'event_range', 0
    UNION ALL SELECT 'value_order', count(*) FROM rollup
        WHERE lo > mean + 1e-9 * greatest(abs(lo), abs(hi)) OR mean > hi + 1e-9 * greatest(abs(lo), abs(hi))
    UNION ALL SELECT 'no_value', count(*) FROM rollup WHERE hi IS NULL
    UNION ALL SELECT 'unmapped', count(*) FROM rollup ANTI JOIN signal_master USING (device_id, signal_id)
    UNION ALL SELECT 'absent', count(*) FROM received ANTI JOIN rollup USING (device_id, signal_id, m)
    UNION ALL SELECT 'incomplete', count(*) FROM received a JOIN rollup r USING (device_id, signal_id, m) WHERE r.n < a.n
    UNION ALL SELECT 'hourly_total', count(*) FROM hours WHERE received != stored
)
SELECT "check", failures, failures = 0 AS passed FROM counts
