-- shift_change_log
WITH rows AS (
    SELECT DISTINCT gt_extracttm, c_shiftcode, gt_starttime, gt_endtime, i_shiftno, c_groupname, c_locstarttime, c_locendtime
    FROM r_shift
),
ex AS (
    SELECT gt_extracttm, LAG(gt_extracttm) OVER (ORDER BY gt_extracttm) AS prev FROM (SELECT DISTINCT gt_extracttm FROM r_shift)
),
cur AS (
    SELECT gt_extracttm, c_shiftcode, count(*) AS n, min(gt_starttime) AS s, min(gt_endtime) AS e, min(i_shiftno) AS no,
        min(c_groupname) AS g, min(c_locstarttime) AS ls, min(c_locendtime) AS le
    FROM rows GROUP BY 1, 2
),
prv AS (
    SELECT ex.gt_extracttm, c.c_shiftcode, c.n, c.s, c.e, c.no, c.g, c.ls, c.le
    FROM cur c JOIN ex ON c.gt_extracttm = ex.prev
),
j AS (
    SELECT COALESCE(c.gt_extracttm, p.gt_extracttm) AS gt_extracttm, COALESCE(c.c_shiftcode, p.c_shiftcode) AS c_shiftcode,
        c.n AS n_cur, p.n AS n_prev,
        list_filter([
            CASE WHEN c.g IS DISTINCT FROM p.g THEN 'c_groupname' END,
            CASE WHEN c.le IS DISTINCT FROM p.le THEN 'c_locendtime' END,
            CASE WHEN c.ls IS DISTINCT FROM p.ls THEN 'c_locstarttime' END,
            CASE WHEN c.e IS DISTINCT FROM p.e THEN 'gt_endtime' END,
            CASE WHEN c.s IS DISTINCT FROM p.s THEN 'gt_starttime' END,
            CASE WHEN c.no IS DISTINCT FROM p.no THEN 'i_shiftno' END
        ], lambda x: x IS NOT NULL) AS diff
    FROM cur c FULL JOIN prv p ON c.gt_extracttm = p.gt_extracttm AND c.c_shiftcode = p.c_shiftcode
),
k AS (
    SELECT *, CASE
        WHEN n_cur > 1 OR n_prev > 1 THEN 'conflict'
        WHEN n_prev IS NULL THEN 'new'
        WHEN n_cur IS NULL THEN 'removed'
        WHEN len(diff) > 0 THEN 'changed' END AS kind
    FROM j
)
SELECT gt_extracttm, c_shiftcode, kind,
    CASE WHEN kind = 'changed' THEN diff ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM k WHERE kind IS NOT NULL
