-- coil_mass_balance_check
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
)
SELECT coil_id, weight, thickness, width, length, deviation FROM (
    SELECT coil_id, weight, thickness, width, length,
        CAST(weight AS DOUBLE) - CAST(thickness AS DOUBLE) * CAST(width AS DOUBLE) * length * 0.0027 AS deviation
    FROM (
        SELECT coil_id, fm_del_thickness_average AS thickness, fm_del_width_average AS width,
            COALESCE(coil_weight_actual, coil_weight_calculated) AS weight,
            CASE WHEN fm_del_thickness_average <> 0 AND fm_del_width_average <> 0 THEN CAST(COALESCE(coil_weight_actual, coil_weight_calculated) AS DOUBLE) * 1e6 / (CAST(fm_del_thickness_average AS DOUBLE) * CAST(fm_del_width_average AS DOUBLE) * 2700.0) END AS length
        FROM stg_conversion
    )
) WHERE abs(deviation) >= 0.01
