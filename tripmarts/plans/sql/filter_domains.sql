-- Values each dashboard filter offers, in code-point order.
, vals AS (
    SELECT DISTINCT 'year' AS dimension, CAST(year(pickup_month) AS VARCHAR) AS value FROM mart_market
    UNION SELECT DISTINCT 'service', service_category FROM mart_market
    UNION SELECT DISTINCT 'borough', borough FROM mart_zones WHERE borough IS NOT NULL
)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value COLLATE C) AS INTEGER) AS position
FROM vals
