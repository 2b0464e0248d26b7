-- Raw rows per service and month named in the file, over 2023-01 to 2026-01.
, landed AS (
    SELECT 'yellow' AS service_type, CAST(regexp_extract(regexp_replace(source_file, '^.*/', ''), '_tripdata_(\d{4}-\d{2})\.parquet$', 1) || '-01' AS DATE) AS month
    FROM yellow_trips
    UNION ALL
    SELECT 'fhvhv', CAST(regexp_extract(regexp_replace(source_file, '^.*/', ''), '_tripdata_(\d{4}-\d{2})\.parquet$', 1) || '-01' AS DATE)
    FROM fhvhv_trips
),
grid AS (
    SELECT s.service_type, CAST(m AS DATE) AS month
    FROM (VALUES ('yellow'), ('fhvhv')) s(service_type),
         generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) g(m)
)
SELECT g.service_type, g.month, CAST(count(l.month) AS BIGINT) AS raw_rows,
       CASE WHEN count(l.month) > 0 THEN 'present' ELSE 'missing' END AS status
FROM grid g LEFT JOIN landed l USING (service_type, month)
GROUP BY ALL
