-- shift_line_load
-- Between two successive times at which a coil enters or leaves, the number of coils is constant.
WITH shifts AS (
    SELECT DISTINCT c_shiftcode AS shift_id, c_groupname AS group_name, gt_starttime AS s, gt_endtime AS e
    FROM r_shift WHERE gt_extracttm = (SELECT max(gt_extracttm) FROM r_shift) AND gt_endtime > gt_starttime
),
runs AS (
    SELECT DISTINCT sh.shift_id, c_coilid AS coil_id, greatest(gt_fceextracttm, sh.s) AS a, least(gt_dczdotm, sh.e) AS b
    FROM r_trkact, shifts sh
    WHERE gt_dczdotm > gt_fceextracttm AND gt_fceextracttm < sh.e AND gt_dczdotm > sh.s
        AND gt_fceextracttm != TIMESTAMP '1970-01-01' AND gt_dczdotm != TIMESTAMP '1970-01-01'
),
times AS (
    SELECT shift_id, s AS t FROM shifts UNION SELECT shift_id, e FROM shifts
    UNION SELECT shift_id, a FROM runs UNION SELECT shift_id, b FROM runs
),
pieces AS (SELECT shift_id, t, lead(t) OVER (PARTITION BY shift_id ORDER BY t) AS u FROM times),
loads AS (
    SELECT p.shift_id, p.t, p.u, count(DISTINCT r.coil_id) AS coils
    FROM pieces p LEFT JOIN runs r ON r.shift_id = p.shift_id AND r.a <= p.t AND p.u <= r.b
    WHERE p.u IS NOT NULL GROUP BY 1, 2, 3
),
idle AS (
    -- Successive idle pieces have equal differences between their rank among all and among idle pieces.
    SELECT shift_id, epoch_us(max(u)) - epoch_us(min(t)) AS us
    FROM (
        SELECT *, row_number() OVER (PARTITION BY shift_id ORDER BY t)
            - row_number() OVER (PARTITION BY shift_id, coils = 0 ORDER BY t) AS run
        FROM loads
    ) WHERE coils = 0 GROUP BY shift_id, run
),
totals AS (
    SELECT shift_id, coalesce(sum(epoch_us(u) - epoch_us(t)) FILTER (coils > 0), 0) AS busy, max(coils) AS peak
    FROM loads GROUP BY 1
)
SELECT sh.shift_id, sh.group_name,
    (SELECT count(DISTINCT coil_id) FROM runs r WHERE r.shift_id = sh.shift_id) AS coil_count,
    CAST(busy / 1e6 AS DECIMAL(18, 6)) AS busy_seconds,
    CAST(coalesce((SELECT max(us) FROM idle i WHERE i.shift_id = sh.shift_id), 0) / 1e6 AS DECIMAL(18, 6)) AS longest_idle_seconds,
    peak AS peak_coils,
    busy / (epoch_us(sh.e) - epoch_us(sh.s)) AS utilisation
FROM shifts sh JOIN totals USING (shift_id)
