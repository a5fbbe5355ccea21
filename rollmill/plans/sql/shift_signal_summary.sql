-- shift_signal_summary
WITH sh AS (
    SELECT DISTINCT c_shiftcode, gt_starttime, gt_endtime FROM r_shift
    WHERE gt_extracttm = (SELECT max(gt_extracttm) FROM r_shift) AND gt_endtime IS NOT NULL AND gt_endtime > gt_starttime
)
SELECT sh.c_shiftcode AS shift_id, s.device_id, s.signal_id, count(*) AS reading_count, count(s.value) AS value_count,
    avg(s.value) AS mean_value, min(s.value) AS min_value, max(s.value) AS max_value
FROM signals s JOIN sh ON sh.gt_starttime <= s.event_timestamp AND s.event_timestamp < sh.gt_endtime
WHERE s.device_id IS NOT NULL
GROUP BY 1, 2, 3
