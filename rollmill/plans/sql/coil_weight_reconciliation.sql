-- coil_weight_reconciliation
WITH d AS (
    SELECT i_routingcode AS routing_code, CAST(CAST(f_coilactwt AS VARCHAR) AS DECIMAL(12,4)) - CAST(CAST(f_coilcalwt AS VARCHAR) AS DECIMAL(12,4)) AS diff
    FROM r_cnvact
    WHERE CAST(CAST(f_coilactwt AS VARCHAR) AS DECIMAL(12,4)) <> 0 AND CAST(CAST(f_coilcalwt AS VARCHAR) AS DECIMAL(12,4)) <> 0
)
SELECT routing_code, count(*) AS pairs,
    avg(CAST(diff AS DOUBLE)) AS mean_difference,
    avg(abs(CAST(diff AS DOUBLE))) AS mean_abs_difference,
    CAST(max(abs(diff)) AS DECIMAL(13,4)) AS max_abs_difference,
    count(*) FILTER (WHERE abs(diff) > 50) AS over_50kg
FROM d GROUP BY 1
