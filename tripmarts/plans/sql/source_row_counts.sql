-- Rows per raw relation with the mode and the files read.
, files AS (
    SELECT CAST(count(DISTINCT source_file) + 1 AS INTEGER) AS n
    FROM (SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM fhvhv_trips) s
)
SELECT 'yellow_trips' AS relation, CAST((SELECT count(*) FROM yellow_trips) AS BIGINT) AS row_count, 'local' AS data_mode, (SELECT n FROM files) AS source_file_count
UNION ALL SELECT 'fhvhv_trips', (SELECT count(*) FROM fhvhv_trips), 'local', (SELECT n FROM files)
UNION ALL SELECT 'taxi_zones', (SELECT count(*) FROM taxi_zones), 'local', (SELECT n FROM files)
