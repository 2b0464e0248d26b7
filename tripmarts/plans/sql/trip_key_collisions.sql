-- Trip ids carried by more than one raw row.
, ids AS (
    SELECT 'yellow' AS service_type, source_file,
           md5('yellow|' || regexp_replace(source_file, '^.*/', '') || '|' || CAST(source_row_number AS VARCHAR)) AS trip_id
    FROM yellow_trips
    UNION ALL
    SELECT 'fhvhv', source_file,
           md5('fhvhv|' || regexp_replace(source_file, '^.*/', '') || '|' || CAST(source_row_number AS VARCHAR))
    FROM fhvhv_trips
)
SELECT trip_id, service_type, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(DISTINCT source_file) AS BIGINT) AS source_paths,
       CASE WHEN count(DISTINCT source_file) = 1 THEN 'repeat' ELSE 'relanded' END AS kind
FROM ids GROUP BY trip_id, service_type HAVING count(*) > 1
