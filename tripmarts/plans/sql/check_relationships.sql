-- Orphan references of the fact and the hourly mart.
, services AS (SELECT DISTINCT md5(service_type || '|' || operator) AS service_key FROM conformed),
days AS (SELECT DISTINCT pickup_date AS date_key FROM conformed),
orphans AS (
    SELECT 'fct_trips' AS child_table, 'service_key' AS child_column, 'dim_service' AS parent_table, service_key AS v
    FROM fct WHERE service_key NOT IN (SELECT service_key FROM services)
    UNION ALL
    SELECT 'fct_trips', 'pickup_zone_id', 'dim_zone', CAST(pickup_zone_id AS VARCHAR)
    FROM fct WHERE pickup_zone_id NOT IN (SELECT zone_id FROM dim_zone)
    UNION ALL
    SELECT 'fct_trips', 'date_key', 'dim_date', CAST(date_key AS VARCHAR)
    FROM fct WHERE date_key NOT IN (SELECT date_key FROM days)
    UNION ALL
    SELECT 'hourly_demand', 'zone_id', 'dim_zone', CAST(zone_id AS VARCHAR)
    FROM mart_hourly WHERE zone_id NOT IN (SELECT zone_id FROM dim_zone)
),
checks(child_table, child_column, parent_table) AS (
    VALUES ('fct_trips', 'service_key', 'dim_service'), ('fct_trips', 'pickup_zone_id', 'dim_zone'),
           ('fct_trips', 'date_key', 'dim_date'), ('hourly_demand', 'zone_id', 'dim_zone')
)
SELECT c.child_table, c.child_column, c.parent_table,
       CAST(count(o.v) AS BIGINT) AS violating_rows, CAST(count(DISTINCT o.v) AS BIGINT) AS orphan_values
FROM checks c LEFT JOIN orphans o USING (child_table, child_column, parent_table)
GROUP BY ALL
