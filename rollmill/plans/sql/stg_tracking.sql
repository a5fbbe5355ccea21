-- stg_tracking
WITH stg_tracking AS (
    SELECT
        c_coilid AS coil_id,
        gt_fceextracttm AS fce_extract_timestamp_utc,
        CASE WHEN gt_dczdotm = TIMESTAMP '1970-01-01 00:00:00' THEN NULL ELSE gt_dczdotm END AS dc_z_off_timestamp_utc
    FROM r_trkact
)
SELECT * FROM stg_tracking
