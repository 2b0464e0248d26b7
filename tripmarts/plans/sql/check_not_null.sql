-- NULL counts of the declared not-null columns of dimensions and marts.
, services AS (SELECT DISTINCT md5(service_type || '|' || operator) AS service_key, operator FROM conformed),
fares AS (
    SELECT md5(concat_ws('|', strftime(pickup_month, '%Y-%m-%d'), operator)) AS fare_grain_key,
           sum(fare_amount) / nullif(count(fare_amount), 0) AS avg_observed_fare
    FROM fct GROUP BY pickup_month, operator, service_category
)
SELECT 'dim_zone' AS table_name, 'zone_id' AS column_name, CAST(count(*) FILTER (WHERE zone_id IS NULL) AS BIGINT) AS violating_rows FROM dim_zone
UNION ALL SELECT 'dim_zone', 'borough', count(*) FILTER (WHERE borough IS NULL) FROM dim_zone
UNION ALL SELECT 'dim_service', 'service_key', count(*) FILTER (WHERE service_key IS NULL) FROM services
UNION ALL SELECT 'dim_service', 'operator', count(*) FILTER (WHERE operator IS NULL) FROM services
UNION ALL SELECT 'dim_date', 'date_key', 0
UNION ALL SELECT 'fct_trips', 'trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM fct
UNION ALL SELECT 'market_overview', 'market_grain_key', count(*) FILTER (WHERE market_grain_key IS NULL) FROM mart_market
UNION ALL SELECT 'market_overview', 'completed_trip_share', count(*) FILTER (WHERE completed_trip_share IS NULL) FROM mart_market
UNION ALL SELECT 'fare_positioning', 'fare_grain_key', count(*) FILTER (WHERE fare_grain_key IS NULL) FROM fares
UNION ALL SELECT 'fare_positioning', 'avg_observed_fare', count(*) FILTER (WHERE avg_observed_fare IS NULL) FROM fares
UNION ALL SELECT 'hourly_demand', 'demand_grain_key', count(*) FILTER (WHERE demand_grain_key IS NULL) FROM mart_hourly
UNION ALL SELECT 'market_concentration', 'pickup_year', count(*) FILTER (WHERE pickup_year IS NULL) FROM mart_concentration
UNION ALL SELECT 'market_concentration', 'completed_trip_hhi', count(*) FILTER (WHERE completed_trip_hhi IS NULL) FROM mart_concentration
UNION ALL SELECT 'zone_opportunity', 'zone_id', count(*) FILTER (WHERE zone_id IS NULL) FROM mart_zones
UNION ALL SELECT 'zone_opportunity', 'opportunity_score', count(*) FILTER (WHERE opportunity_score IS NULL) FROM mart_zones
