-- duplicate_coil_check
SELECT 'r_cnvact' AS source, c_coilid AS coil_id, count(*) AS n,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM r_cnvact x WHERE x.c_coilid = r.c_coilid)) AS distinct_rows
FROM r_cnvact r WHERE c_coilid IS NOT NULL GROUP BY c_coilid HAVING count(*) > 1
UNION ALL
SELECT 'r_trkact' AS source, c_coilid AS coil_id, count(*) AS n,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM r_trkact x WHERE x.c_coilid = r.c_coilid)) AS distinct_rows
FROM r_trkact r WHERE c_coilid IS NOT NULL GROUP BY c_coilid HAVING count(*) > 1
