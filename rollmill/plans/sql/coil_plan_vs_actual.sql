WITH plan AS (
    SELECT c_coilid AS coil_id,
        CAST(CAST(f_fmdelthktarg AS VARCHAR) AS DECIMAL(12,4)) AS thickness,
        CAST(CAST(f_fmdelwidtarg AS VARCHAR) AS DECIMAL(12,4)) AS width,
        i_routingcode AS routing
    FROM r_pdi
    WHERE b_iserrordata IS DISTINCT FROM 1
    QUALIFY row_number() OVER (PARTITION BY c_coilid ORDER BY gt_historykeytm DESC) = 1
), actual AS (
    SELECT c_coilid AS coil_id,
        CAST(CAST(f_fmdelthkave AS VARCHAR) AS DECIMAL(12,4)) AS thickness,
        CAST(CAST(f_fmdelwidave AS VARCHAR) AS DECIMAL(12,4)) AS width,
        i_routingcode AS routing
    FROM r_cnvact
    QUALIFY row_number() OVER (PARTITION BY c_coilid ORDER BY gt_historykeytm DESC) = 1
)
SELECT coalesce(p.coil_id, a.coil_id) AS coil_id,
    CASE WHEN a.coil_id IS NULL THEN 'not_produced' WHEN p.coil_id IS NULL THEN 'unplanned' ELSE 'produced' END AS status,
    p.thickness AS planned_thickness, a.thickness AS measured_thickness, a.thickness - p.thickness AS thickness_deviation,
    p.width AS planned_width, a.width AS measured_width, a.width - p.width AS width_deviation,
    p.routing AS planned_routing_code, a.routing AS actual_routing_code, p.routing <> a.routing AS is_rerouted
FROM plan p FULL JOIN actual a ON p.coil_id = a.coil_id
