-- reject_reason_pareto
WITH r AS (
    SELECT NULLIF(upper(trim(c_rejectreasoncode)), '') AS reject_reason_code,
        NULLIF(CAST(CAST(f_coilactwt AS VARCHAR) AS DECIMAL(12,4)), 0) AS w
    FROM r_cnvact WHERE b_isrejected = 1
),
g AS (
    SELECT reject_reason_code, count(*) AS reject_count, CAST(sum(w) AS DECIMAL(22,4)) AS reject_weight
    FROM r GROUP BY 1
),
s AS (
    SELECT *, reject_count / sum(reject_count) OVER () AS share,
        CAST(ROW_NUMBER() OVER (ORDER BY reject_count DESC, reject_reason_code ASC NULLS LAST) AS INTEGER) AS rank
    FROM g
)
SELECT *, sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM s
