-- Deliveries of one monthly file ranked by landing.
WITH counted AS (
    SELECT 'yellow' AS service_type, source_file AS path, count(*) AS raw_rows, count(DISTINCT source_row_number) AS distinct_rows
    FROM yellow_trips GROUP BY ALL
    UNION ALL
    SELECT 'fhvhv', source_file, count(*), count(DISTINCT source_row_number) FROM fhvhv_trips GROUP BY ALL
),
listed AS (SELECT service_type, file_path AS path, max(landed_at) AS landed_at FROM landed_files GROUP BY ALL),
known AS (SELECT service_type, path FROM counted UNION SELECT service_type, path FROM listed),
ranked AS (
    SELECT k.service_type, k.path, l.landed_at, coalesce(c.raw_rows, 0) AS raw_rows, c.distinct_rows,
           row_number() OVER (PARTITION BY k.service_type, regexp_replace(k.path, '^.*/', ''), c.raw_rows IS NULL
                              ORDER BY l.landed_at DESC NULLS LAST, k.path DESC) AS place
    FROM known k
    LEFT JOIN counted c ON c.service_type = k.service_type AND c.path = k.path
    LEFT JOIN listed l ON l.service_type = k.service_type AND l.path = k.path
)
SELECT service_type, path, landed_at, CAST(raw_rows AS BIGINT) AS raw_rows,
       CASE WHEN raw_rows = 0 THEN 'no_rows' WHEN place = 1 THEN 'current' ELSE 'superseded' END AS status,
       CAST(CASE WHEN raw_rows > 0 AND place = 1 THEN distinct_rows ELSE 0 END AS BIGINT) AS held_rows
FROM ranked
