-- attribution_quarantine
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
)
SELECT c.coil_id, COALESCE(c.eject_timestamp_utc, t.fce_extract_timestamp_utc + INTERVAL 35 MINUTE) AS shift_attribution_timestamp_utc,
    CASE WHEN COALESCE(c.eject_timestamp_utc, t.fce_extract_timestamp_utc + INTERVAL 35 MINUTE) IS NULL THEN 'no_time' ELSE 'no_shift' END AS reason
FROM stg_conversion c
LEFT JOIN stg_tracking t ON c.coil_id = t.coil_id
LEFT JOIN stg_shift s ON s.shift_start_timestamp_utc <= COALESCE(c.eject_timestamp_utc, t.fce_extract_timestamp_utc + INTERVAL 35 MINUTE) AND COALESCE(c.eject_timestamp_utc, t.fce_extract_timestamp_utc + INTERVAL 35 MINUTE) < s.shift_end_timestamp_utc
WHERE s.shift_id IS NULL
