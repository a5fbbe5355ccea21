-- negative_duration_check
WITH stg_tracking AS (
    SELECT
        c_coilid AS coil_id,
        gt_fceextracttm AS fce_extract_timestamp_utc,
        CASE WHEN gt_dczdotm = TIMESTAMP '1970-01-01 00:00:00' THEN NULL ELSE gt_dczdotm END AS dc_z_off_timestamp_utc
    FROM r_trkact
)
SELECT * FROM (
    SELECT coil_id, fce_extract_timestamp_utc, dc_z_off_timestamp_utc,
        CAST(CAST(epoch_us(dc_z_off_timestamp_utc) - epoch_us(fce_extract_timestamp_utc) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS process_duration_seconds
    FROM stg_tracking
) WHERE process_duration_seconds < 0
