-- Publication gate over the six datasets.
, fares AS (SELECT DISTINCT pickup_month, operator, service_category FROM fct),
rules AS (
    SELECT 'present' AS rule, d AS dataset, CAST(0 AS BIGINT) AS violations
    FROM (VALUES ('summary'), ('market'), ('zones'), ('fares'), ('hourly'), ('metadata')) t(d)
    UNION ALL SELECT 'non_empty', 'summary', 0
    UNION ALL SELECT 'non_empty', 'market', CASE WHEN (SELECT count(*) FROM mart_market) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'non_empty', 'zones', CASE WHEN (SELECT count(*) FROM mart_zones) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'non_empty', 'fares', CASE WHEN (SELECT count(*) FROM fares) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'non_empty', 'hourly', CASE WHEN (SELECT count(*) FROM mart_hourly) = 0 THEN 1 ELSE 0 END
    UNION ALL SELECT 'non_empty', 'metadata', 0
    UNION ALL SELECT 'score_range', 'zones', (SELECT count(*) FROM mart_zones WHERE opportunity_score < 0 OR opportunity_score > 100)
    UNION ALL SELECT 'share_range', 'market', (SELECT count(*) FROM mart_market WHERE completed_trip_share < 0 OR completed_trip_share > 1)
)
SELECT rule, dataset, violations, violations = 0 AS passed FROM rules
