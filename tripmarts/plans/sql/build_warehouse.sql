-- Rows of each stored dimension and mart.
, services AS (SELECT DISTINCT service_type, operator FROM conformed),
fares AS (SELECT DISTINCT pickup_month, operator, service_category FROM fct),
days AS (SELECT date_diff('day', min(pickup_date), max(pickup_date)) + 1 AS n FROM conformed)
SELECT 'dim_zone' AS table_name, CAST((SELECT count(*) FROM dim_zone) AS BIGINT) AS row_count
UNION ALL SELECT 'dim_service', (SELECT count(*) FROM services)
UNION ALL SELECT 'dim_date', (SELECT n FROM days)
UNION ALL SELECT 'market_overview', (SELECT count(*) FROM mart_market)
UNION ALL SELECT 'fare_positioning', (SELECT count(*) FROM fares)
UNION ALL SELECT 'hourly_demand', (SELECT count(*) FROM mart_hourly)
UNION ALL SELECT 'market_concentration', (SELECT count(*) FROM mart_concentration)
UNION ALL SELECT 'zone_opportunity', (SELECT count(*) FROM mart_zones)
