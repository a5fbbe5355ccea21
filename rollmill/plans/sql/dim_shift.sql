-- dim_shift
WITH snap_rows AS (
    SELECT DISTINCT
        gt_extracttm AS run_ts,
        c_shiftcode AS shift_id,
        gt_starttime AS shift_start_timestamp_utc,
        gt_endtime AS shift_end_timestamp_utc,
        i_shiftno AS shift_no,
        c_groupname AS group_name,
        try_strptime(c_locstarttime, '%Y%m%d%H%M%S') AS shift_start_timestamp_local,
        try_strptime(c_locendtime, '%Y%m%d%H%M%S') AS shift_end_timestamp_local
    FROM r_shift
),
snap_cmp AS (
    SELECT *,
        LAG(run_ts) OVER w AS prev_run,
        LAG(shift_start_timestamp_utc) OVER w AS prev_shift_start_timestamp_utc,
        LAG(shift_end_timestamp_utc) OVER w AS prev_shift_end_timestamp_utc,
        LAG(shift_no) OVER w AS prev_shift_no,
        LAG(group_name) OVER w AS prev_group_name,
        LAG(shift_start_timestamp_local) OVER w AS prev_shift_start_timestamp_local,
        LAG(shift_end_timestamp_local) OVER w AS prev_shift_end_timestamp_local
    FROM snap_rows
    WINDOW w AS (PARTITION BY shift_id ORDER BY run_ts)
),
snap_versions AS (
    SELECT shift_id, shift_start_timestamp_utc, shift_end_timestamp_utc, shift_no, group_name, shift_start_timestamp_local, shift_end_timestamp_local, run_ts AS dbt_valid_from
    FROM snap_cmp
    WHERE prev_run IS NULL
       OR shift_start_timestamp_utc IS DISTINCT FROM prev_shift_start_timestamp_utc
       OR shift_end_timestamp_utc IS DISTINCT FROM prev_shift_end_timestamp_utc
       OR shift_no IS DISTINCT FROM prev_shift_no
       OR group_name IS DISTINCT FROM prev_group_name
       OR shift_start_timestamp_local IS DISTINCT FROM prev_shift_start_timestamp_local
       OR shift_end_timestamp_local IS DISTINCT FROM prev_shift_end_timestamp_local
),
snap_shift AS (
    SELECT
        shift_id, shift_start_timestamp_utc, shift_end_timestamp_utc, shift_no, group_name, shift_start_timestamp_local, shift_end_timestamp_local,
        md5(shift_id || '-' || CAST(dbt_valid_from AS VARCHAR)) AS dbt_scd_id,
        dbt_valid_from AS dbt_updated_at,
        dbt_valid_from,
        LEAD(dbt_valid_from) OVER (PARTITION BY shift_id ORDER BY dbt_valid_from) AS dbt_valid_to
    FROM snap_versions
),
dim_shift AS (
    SELECT md5(shift_id || '-' || CAST(dbt_valid_from AS VARCHAR)) AS shift_key, *
    FROM snap_shift
)
SELECT * FROM dim_shift
