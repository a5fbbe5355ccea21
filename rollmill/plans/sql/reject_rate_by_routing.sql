-- reject_rate_by_routing
SELECT i_routingcode AS routing_code,
    count(*) AS records,
    count(*) FILTER (WHERE b_isrejected = 1) AS rejected,
    count(*) FILTER (WHERE b_isrejected = 0) AS completed,
    count(*) FILTER (WHERE b_isrejected IS NULL OR b_isrejected NOT IN (0, 1)) AS undecided,
    count(*) FILTER (WHERE b_isrejected = 1) / count(*) AS reject_ratio
FROM r_cnvact GROUP BY 1
