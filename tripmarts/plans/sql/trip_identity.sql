-- Trip ids of every raw row of both feeds.
SELECT 'yellow' AS service_type, source_file, source_row_number,
       md5('yellow|' || regexp_replace(source_file, '^.*/', '') || '|' || CAST(source_row_number AS VARCHAR)) AS trip_id
FROM yellow_trips
UNION ALL
SELECT 'fhvhv', source_file, source_row_number,
       md5('fhvhv|' || regexp_replace(source_file, '^.*/', '') || '|' || CAST(source_row_number AS VARCHAR))
FROM fhvhv_trips
