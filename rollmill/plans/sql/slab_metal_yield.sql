WITH plan AS (
    SELECT c_coilid AS coil_id, c_slabid AS slab_id,
        NULLIF(CAST(CAST(f_slabwt AS VARCHAR) AS DECIMAL(12,4)), 0) AS slab_weight
    FROM r_pdi
    WHERE b_iserrordata IS DISTINCT FROM 1
    QUALIFY row_number() OVER (PARTITION BY c_coilid ORDER BY gt_historykeytm DESC) = 1
), actual AS (
    SELECT c_coilid AS coil_id,
        coalesce(NULLIF(CAST(CAST(f_coilactwt AS VARCHAR) AS DECIMAL(12,4)), 0),
                 NULLIF(CAST(CAST(f_coilcalwt AS VARCHAR) AS DECIMAL(12,4)), 0)) AS weight
    FROM r_cnvact
    QUALIFY row_number() OVER (PARTITION BY c_coilid ORDER BY gt_historykeytm DESC) = 1
), slab AS (
    SELECT slab_id, max(slab_weight) AS slab_weight, count(*) AS planned_coils,
        count(weight) AS weighed_coils, sum(weight) AS coil_weight
    FROM plan LEFT JOIN actual USING (coil_id)
    WHERE slab_id IS NOT NULL
    GROUP BY slab_id
)
SELECT *, CASE WHEN weighed_coils = planned_coils AND slab_weight > 0
    THEN CAST(coil_weight AS DOUBLE) / CAST(slab_weight AS DOUBLE) END AS yield_ratio
FROM slab
