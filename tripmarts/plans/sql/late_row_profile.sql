-- Rows per feed and file month by where their pickup falls.
, rows_ AS (
    SELECT 'yellow' AS feed, source_file, tpep_pickup_datetime AS p FROM yellow_trips
    UNION ALL SELECT 'fhvhv', source_file, pickup_datetime FROM fhvhv_trips
),
tagged AS (
    SELECT feed, p, CAST(regexp_extract(regexp_replace(source_file, '^.*/', ''), '_tripdata_(\d{4}-\d{2})\.parquet$', 1) || '-01' AS DATE) AS file_month
    FROM rows_
)
SELECT feed, file_month, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE p < file_month) AS BIGINT) AS earlier_rows,
       CAST(count(*) FILTER (WHERE p >= file_month AND p < file_month + INTERVAL 1 MONTH) AS BIGINT) AS in_month_rows,
       CAST(count(*) FILTER (WHERE p >= file_month + INTERVAL 1 MONTH) AS BIGINT) AS later_rows,
       CAST(count(*) FILTER (WHERE p IS NULL) AS BIGINT) AS null_pickup_rows,
       CAST(count(*) FILTER (WHERE p < TIMESTAMP '2023-01-01' OR p >= TIMESTAMP '2026-01-01') AS BIGINT) AS outside_window_rows
FROM tagged GROUP BY ALL
