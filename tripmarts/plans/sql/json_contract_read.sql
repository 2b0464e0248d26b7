-- Envelopes read back: declared and counted rows of each dataset.
, fares AS (SELECT DISTINCT pickup_month, operator, service_category FROM fct),
counts AS (
    SELECT 'summary' AS dataset, CAST(1 AS BIGINT) AS n
    UNION ALL SELECT 'market', (SELECT count(*) FROM mart_market)
    UNION ALL SELECT 'zones', (SELECT count(*) FROM mart_zones)
    UNION ALL SELECT 'fares', (SELECT count(*) FROM fares)
    UNION ALL SELECT 'hourly', (SELECT count(*) FROM mart_hourly)
    UNION ALL SELECT 'metadata', 1
)
SELECT dataset, '1.0.0' AS schema_version, n AS row_count, n AS data_rows FROM counts
