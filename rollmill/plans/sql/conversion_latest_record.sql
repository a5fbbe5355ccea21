-- conversion_latest_record
SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(*) OVER (PARTITION BY c_coilid) AS record_count,
        ROW_NUMBER() OVER (PARTITION BY c_coilid ORDER BY gt_historykeytm DESC) AS rn
    FROM r_cnvact WHERE c_coilid IS NOT NULL
) WHERE rn = 1
