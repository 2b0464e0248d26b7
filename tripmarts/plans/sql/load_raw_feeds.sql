-- Rows now held by each raw relation after a local-mode load.
SELECT 'yellow_trips' AS relation, CAST((SELECT count(*) FROM yellow_trips) AS BIGINT) AS row_count, 'local' AS data_mode
UNION ALL SELECT 'fhvhv_trips', (SELECT count(*) FROM fhvhv_trips), 'local'
UNION ALL SELECT 'taxi_zones', (SELECT count(*) FROM taxi_zones), 'local'
