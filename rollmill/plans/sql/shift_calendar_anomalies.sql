-- shift_calendar_anomalies
WITH rows AS (
    SELECT DISTINCT gt_extracttm, c_shiftcode, gt_starttime, gt_endtime, i_shiftno, c_groupname, c_locstarttime, c_locendtime
    FROM r_shift
),
valid AS (
    SELECT DISTINCT gt_extracttm, c_shiftcode, gt_starttime, gt_endtime FROM rows
    WHERE gt_endtime IS NOT NULL AND gt_endtime > gt_starttime
),
covered AS (
    SELECT *, max(gt_endtime) OVER (PARTITION BY gt_extracttm ORDER BY gt_starttime, gt_endtime
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM valid
)
SELECT gt_extracttm, 'open' AS kind, c_shiftcode AS shift_id, CAST(NULL AS VARCHAR) AS other_shift_id,
    gt_starttime AS period_start, CAST(NULL AS TIMESTAMP) AS period_end
FROM rows WHERE gt_endtime IS NULL
UNION ALL
SELECT gt_extracttm, 'inverted', c_shiftcode, NULL, gt_starttime, gt_endtime FROM rows WHERE gt_endtime <= gt_starttime
UNION ALL
SELECT DISTINCT a.gt_extracttm, 'overlap', a.c_shiftcode, b.c_shiftcode,
    greatest(a.gt_starttime, b.gt_starttime), least(a.gt_endtime, b.gt_endtime)
FROM valid a JOIN valid b ON a.gt_extracttm = b.gt_extracttm AND a.c_shiftcode < b.c_shiftcode
    AND a.gt_starttime < b.gt_endtime AND b.gt_starttime < a.gt_endtime
UNION ALL
SELECT DISTINCT gt_extracttm, 'gap', NULL, NULL, reach, gt_starttime FROM covered
WHERE reach IS NOT NULL AND gt_starttime > reach
UNION ALL
SELECT gt_extracttm, 'conflict', c_shiftcode, NULL, NULL, NULL FROM rows GROUP BY gt_extracttm, c_shiftcode HAVING count(*) > 1
