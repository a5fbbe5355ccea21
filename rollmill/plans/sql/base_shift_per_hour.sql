-- base_shift_per_hour
WITH stg_conversion AS (
    SELECT
        c_piecename AS piecename,
        try_strptime(c_historykeytm, '%Y%m%d%H%M%S') AS timestamp_local,
        gt_historykeytm AS timestamp_utc,
        c_coilid AS coil_id,
        c_palletno AS pallet_no,
        i_dcno AS dc_no,
        CAST(CAST(f_fmdelthktarg AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_thickness_target,
        CAST(CAST(f_fmdelwidtarg AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_width_target,
        CAST(CAST(f_fmdelthkave AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_thickness_average,
        CAST(CAST(f_fmdelwidave AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_width_average,
        CAST(CAST(f_coildiainner AS VARCHAR) AS DECIMAL(12,4)) AS coil_diameter_inner,
        CAST(CAST(f_coildiaouter AS VARCHAR) AS DECIMAL(12,4)) AS coil_diameter_outer,
        CASE b_weightopeflag WHEN 1 THEN true WHEN 0 THEN false END AS weight_operation_flag,
        gt_weighttm AS weight_measured_timestamp,
        NULLIF(CAST(CAST(f_coilcalwt AS VARCHAR) AS DECIMAL(12,4)), 0) AS coil_weight_calculated,
        NULLIF(CAST(CAST(f_coilactwt AS VARCHAR) AS DECIMAL(12,4)), 0) AS coil_weight_actual,
        i_routingcode AS routing_code,
        c_coilshape AS coil_shape,
        c_coilshapereason AS coil_shape_reason,
        c_stripsurface AS strip_surface,
        c_stripsurfacereason AS strip_surface_reason,
        CASE WHEN gt_ejecttm = TIMESTAMP '1970-01-01 00:00:00' THEN NULL ELSE gt_ejecttm END AS eject_timestamp_utc,
        CASE b_isrejected WHEN 1 THEN true WHEN 0 THEN false END AS is_rejected,
        c_rejectarea AS reject_area,
        c_rejectreasoncode AS reject_reason_code,
        c_rejectreason AS reject_reason,
        gt_rejecttm AS reject_timestamp_utc,
        CASE b_inspectcomp WHEN 1 THEN true WHEN 0 THEN false END AS is_inspected,
        CASE b_holdmove WHEN 1 THEN true WHEN 0 THEN false END AS is_hold_move,
        CASE b_insprequest WHEN 1 THEN true WHEN 0 THEN false END AS is_inspect_requested,
        i_strapnumber AS strap_number
    FROM r_cnvact
),
stg_tracking AS (
    SELECT
        c_coilid AS coil_id,
        gt_fceextracttm AS fce_extract_timestamp_utc,
        CASE WHEN gt_dczdotm = TIMESTAMP '1970-01-01 00:00:00' THEN NULL ELSE gt_dczdotm END AS dc_z_off_timestamp_utc
    FROM r_trkact
),
stg_shift AS (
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
),
snap_rows AS (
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
),
enriched AS (
    SELECT
        c.coil_id,
        c.is_rejected,
        COALESCE(c.eject_timestamp_utc, t.fce_extract_timestamp_utc + INTERVAL 35 MINUTE) AS ts,
        c.coil_weight_actual,
        c.coil_weight_calculated,
        CASE WHEN c.fm_del_thickness_average <> 0 AND c.fm_del_width_average <> 0 THEN CAST(COALESCE(c.coil_weight_actual, c.coil_weight_calculated) AS DOUBLE) * 1e6 / (CAST(c.fm_del_thickness_average AS DOUBLE) * CAST(c.fm_del_width_average AS DOUBLE) * 2700.0) END AS len,
        c.fm_del_width_average AS coil_width,
        c.fm_del_thickness_average AS coil_thickness,
        CAST(CAST(epoch_us(t.dc_z_off_timestamp_utc) - epoch_us(t.fce_extract_timestamp_utc) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS dur,
        s.shift_id
    FROM stg_conversion c
    LEFT JOIN stg_tracking t ON c.coil_id = t.coil_id
    LEFT JOIN stg_shift s
        ON s.shift_start_timestamp_utc <= COALESCE(c.eject_timestamp_utc, t.fce_extract_timestamp_utc + INTERVAL 35 MINUTE) AND COALESCE(c.eject_timestamp_utc, t.fce_extract_timestamp_utc + INTERVAL 35 MINUTE) < s.shift_end_timestamp_utc
),
open_dim AS (
    SELECT shift_id, shift_key FROM dim_shift WHERE dbt_valid_to IS NULL
),
fact_coil_completion AS (
    SELECT
        e.coil_id,
        d.shift_key,
        e.ts AS coil_completion_timestamp,
        COALESCE(e.coil_weight_actual, e.coil_weight_calculated) AS coil_weight,
        CAST(CAST(e.len AS VARCHAR) AS DECIMAL(12,4)) AS coil_length,
        e.coil_width,
        e.coil_thickness,
        e.dur AS coil_completion_duration
    FROM enriched e
    LEFT JOIN open_dim d ON e.shift_id = d.shift_id
    WHERE e.is_rejected IS NOT TRUE
),
fact_coil_rejection AS (
    SELECT
        e.coil_id,
        d.shift_key,
        e.ts AS coil_completion_timestamp,
        e.coil_weight_actual AS coil_weight,
        CAST(CAST(e.len AS VARCHAR) AS DECIMAL(12,4)) AS coil_length,
        e.coil_width,
        e.coil_thickness,
        e.dur AS coil_completion_duration
    FROM enriched e
    LEFT JOIN open_dim d ON e.shift_id = d.shift_id
    WHERE e.is_rejected IS TRUE
),
fact_rows AS (
    SELECT f.*, d.shift_id, d.group_name, date_trunc('hour', f.coil_completion_timestamp) AS hour
    FROM fact_coil_completion f
    LEFT JOIN dim_shift d ON f.shift_key = d.shift_key
),
base AS (
    SELECT hour, shift_id, group_name,
        ROW_NUMBER() OVER (PARTITION BY hour ORDER BY coil_completion_timestamp, coil_id, shift_id NULLS LAST) AS rn
    FROM fact_rows
    WHERE hour IS NOT NULL
)
SELECT h.hour, b.shift_id, b.group_name
FROM (SELECT DISTINCT hour FROM fact_rows) h
LEFT JOIN (
    SELECT hour, shift_id, group_name,
        ROW_NUMBER() OVER (PARTITION BY hour ORDER BY coil_completion_timestamp, coil_id, shift_id NULLS LAST) AS rn
    FROM fact_rows
) b ON h.hour IS NOT DISTINCT FROM b.hour AND b.rn = 1
