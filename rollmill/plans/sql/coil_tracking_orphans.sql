-- coil_tracking_orphans
WITH c AS (SELECT c_coilid AS coil_id, count(*) AS n FROM r_cnvact WHERE c_coilid IS NOT NULL GROUP BY 1),
t AS (SELECT c_coilid AS coil_id, count(*) AS n FROM r_trkact WHERE c_coilid IS NOT NULL GROUP BY 1)
SELECT c.coil_id, 'no_tracking' AS side, c.n AS rows FROM c WHERE c.coil_id NOT IN (SELECT coil_id FROM t)
UNION ALL
SELECT t.coil_id, 'no_conversion' AS side, t.n AS rows FROM t WHERE t.coil_id NOT IN (SELECT coil_id FROM c)
