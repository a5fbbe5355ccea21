-- conversion_input_validation
WITH rules AS (
    SELECT c_coilid, gt_historykeytm, 'bad_local_time' AS rule FROM r_cnvact
        WHERE try_strptime(c_historykeytm, '%Y%m%d%H%M%S') IS NULL
    UNION ALL
    SELECT c_coilid, gt_historykeytm, 'bad_flag' FROM r_cnvact
        WHERE b_weightopeflag NOT IN (0, 1) OR b_isrejected NOT IN (0, 1) OR b_inspectcomp NOT IN (0, 1)
           OR b_holdmove NOT IN (0, 1) OR b_insprequest NOT IN (0, 1)
    UNION ALL
    SELECT c_coilid, gt_historykeytm, 'missing_weight' FROM r_cnvact
        WHERE COALESCE(CAST(CAST(f_coilactwt AS VARCHAR) AS DECIMAL(12,4)), 0) = 0 AND COALESCE(CAST(CAST(f_coilcalwt AS VARCHAR) AS DECIMAL(12,4)), 0) = 0
    UNION ALL
    SELECT c_coilid, gt_historykeytm, 'zero_dimension' FROM r_cnvact
        WHERE f_fmdelthkave IS NULL OR f_fmdelthkave = 0 OR f_fmdelwidave IS NULL OR f_fmdelwidave = 0
    UNION ALL
    SELECT c_coilid, gt_historykeytm, 'epoch_eject' FROM r_cnvact WHERE gt_ejecttm = TIMESTAMP '1970-01-01 00:00:00'
)
SELECT c_coilid, gt_historykeytm, rule, count(*) AS rows FROM rules GROUP BY ALL
UNION ALL
SELECT c_coilid, gt_historykeytm, 'repeated_row', count(*) FROM r_cnvact GROUP BY ALL HAVING count(*) > 1
