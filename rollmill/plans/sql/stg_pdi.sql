SELECT
    c_piecename AS piecename,
    try_strptime(c_historykeytm, '%Y%m%d%H%M%S') AS timestamp_local,
    gt_historykeytm AS timestamp_utc,
    c_slabid AS slab_id,
    c_coilid AS coil_id,
    CASE b_iserrordata WHEN 1 THEN true WHEN 0 THEN false END AS is_error_data,
    NULLIF(gt_expiretm, TIMESTAMP '1970-01-01 00:00:00') AS expire_timestamp_utc,
    i_ghostcoilmode AS ghost_coil_mode,
    CASE b_mdllrnskip WHEN 1 THEN true WHEN 0 THEN false END AS mdllrn_skip,
    c_gradename AS grade_name,
    CAST(CAST(f_slabthkcold AS VARCHAR) AS DECIMAL(12,4)) AS slab_thickness_cold,
    CAST(CAST(f_slablencold AS VARCHAR) AS DECIMAL(12,4)) AS slab_length_cold,
    CAST(CAST(f_slabwidcold AS VARCHAR) AS DECIMAL(12,4)) AS slab_width_cold,
    NULLIF(CAST(CAST(f_slabwt AS VARCHAR) AS DECIMAL(12,4)), 0) AS slab_weight,
    i_slabidctr AS slab_id_ctr,
    CAST(CAST(f_rmdelthktarg AS VARCHAR) AS DECIMAL(12,4)) AS rm_del_thickness_target,
    CAST(CAST(f_rmdeltemptarg AS VARCHAR) AS DECIMAL(12,4)) AS rm_del_temperature_target,
    CAST(CAST(f_rmdeltemptolpos AS VARCHAR) AS DECIMAL(12,4)) AS rm_del_temperature_target_tolerance_positive,
    CAST(CAST(f_rmdeltemptolneg AS VARCHAR) AS DECIMAL(12,4)) AS rm_del_temperature_target_tolerance_negative,
    CAST(CAST(f_rmdelthkcold AS VARCHAR) AS DECIMAL(12,4)) AS rm_del_thickness_cold,
    CAST(CAST(f_rmdelwidcold AS VARCHAR) AS DECIMAL(12,4)) AS rm_del_width_cold,
    CAST(CAST(f_fmenttemptarg AS VARCHAR) AS DECIMAL(12,4)) AS fm_ent_temperature_target,
    CAST(CAST(f_rsucalcxfrthick AS VARCHAR) AS DECIMAL(12,4)) AS rsucalcxfrthick,
    CASE b_isrecharged WHEN 1 THEN true WHEN 0 THEN false END AS is_recharged_flag,
    CAST(CAST(f_fmdelthktarg AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_thickness_target,
    CAST(CAST(f_fmdelthktargorg AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_thickness_target_original,
    CAST(CAST(f_fmdelthknom AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_thickness_nominal,
    CAST(CAST(f_fmdelwidtarg AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_width_target,
    CAST(CAST(f_fmdelwidtargorg AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_width_target_original,
    CAST(CAST(f_fmdelwidnom AS VARCHAR) AS DECIMAL(12,4)) AS fm_del_width_nominal,
    c_producttype AS product_type,
    i_dividecuts AS number_of_devide_cuts,
    CASE b_isdivided WHEN 1 THEN true WHEN 0 THEN false END AS is_divided,
    i_routingcode AS routing_code,
    CAST(CAST(f_slabthkcoldorg AS VARCHAR) AS DECIMAL(12,4)) AS slab_thickness_cold_original,
    CAST(CAST(f_slablencoldorg AS VARCHAR) AS DECIMAL(12,4)) AS slab_length_cold_original,
    CAST(CAST(f_slabwidcoldorg AS VARCHAR) AS DECIMAL(12,4)) AS slab_width_cold_original,
    NULLIF(CAST(CAST(f_slabwtorg AS VARCHAR) AS DECIMAL(12,4)), 0) AS slab_weight_original,
    i_sequenceno AS sequence_no,
    c_plannedcoilid AS planned_coil_id,
    c_plannedslabid AS planned_slab_id
FROM r_pdi
