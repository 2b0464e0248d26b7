-- Non-NULL key values seen more than once.
SELECT 'fct_trips' AS table_name, 'trip_id' AS column_name, trip_id AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM fct GROUP BY trip_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_zone', 'zone_id', CAST(zone_id AS VARCHAR), count(*) FROM dim_zone GROUP BY zone_id HAVING count(*) > 1
