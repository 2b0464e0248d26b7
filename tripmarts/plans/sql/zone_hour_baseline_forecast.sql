-- Baseline of the week from 2025-12-07 from the four weeks before.
, hist AS (
    SELECT pickup_zone_id AS zone_id, pickup_day_of_week AS day_of_week, pickup_hour, count(*) AS n
    FROM fct WHERE pickup_at >= TIMESTAMP '2025-11-09' AND pickup_at < TIMESTAMP '2025-12-07'
    GROUP BY ALL
),
cells AS (
    SELECT z.zone_id, CAST(c // 24 AS INTEGER) AS day_of_week, CAST(c % 24 AS INTEGER) AS pickup_hour
    FROM (SELECT DISTINCT zone_id FROM hist) z, range(168) t(c)
)
SELECT c.zone_id, c.day_of_week, c.pickup_hour, CAST(DATE '2025-12-07' + c.day_of_week AS DATE) AS forecast_date,
       CAST(coalesce(h.n, 0) AS BIGINT) AS history_trips, coalesce(h.n, 0) / 4.0 AS forecast_trips
FROM cells c LEFT JOIN hist h USING (zone_id, day_of_week, pickup_hour)
