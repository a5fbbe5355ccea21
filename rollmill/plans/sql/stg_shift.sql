-- stg_shift
WITH stg_shift AS (
    SELECT DISTINCT
        c_shiftcode AS shift_id,
        gt_starttime AS shift_start_timestamp_utc,
        gt_endtime AS shift_end_timestamp_utc,
        i_shiftno AS shift_no,
        c_groupname AS group_name,
        try_strptime(c_locstarttime, '%Y%m%d%H%M%S') AS shift_start_timestamp_local,
        try_strptime(c_locendtime, '%Y%m%d%H%M%S') AS shift_end_timestamp_local
    FROM r_shift
    WHERE gt_extracttm = (SELECT max(gt_extracttm) FROM r_shift)
)
SELECT * FROM stg_shift
