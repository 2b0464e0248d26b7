-- Manifest of the six exported datasets.
, fares AS (SELECT DISTINCT pickup_month, operator, service_category FROM fct)
SELECT 'summary' AS dataset, '1.0.0' AS schema_version, CAST(1 AS BIGINT) AS row_count
UNION ALL SELECT 'market', '1.0.0', (SELECT count(*) FROM mart_market)
UNION ALL SELECT 'zones', '1.0.0', (SELECT count(*) FROM mart_zones)
UNION ALL SELECT 'fares', '1.0.0', (SELECT count(*) FROM fares)
UNION ALL SELECT 'hourly', '1.0.0', (SELECT count(*) FROM mart_hourly)
UNION ALL SELECT 'metadata', '1.0.0', 1
