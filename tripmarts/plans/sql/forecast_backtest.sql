-- Rolling-origin error of the four-week zone-hour baseline, every Sunday 2023-02-05 to 2025-12-21.
, weekly AS (
    SELECT pickup_zone_id AS zone_id, CAST(date_key - CAST(dayofweek(date_key) AS INTEGER) AS DATE) AS week,
           pickup_day_of_week AS dow, pickup_hour AS hour, count(*) AS n
    FROM fct GROUP BY ALL
),
origins AS (
    SELECT CAST(o AS DATE) AS origin
    FROM generate_series(TIMESTAMP '2023-02-05', TIMESTAMP '2025-12-21', INTERVAL 7 DAY) g(o)
),
cells AS (
    SELECT o.origin, w.zone_id, w.dow, w.hour,
           sum(CASE WHEN w.week = o.origin THEN w.n ELSE 0 END) AS actual,
           sum(CASE WHEN w.week < o.origin THEN w.n ELSE 0 END) AS history
    FROM origins o JOIN weekly w ON w.week >= o.origin - INTERVAL 28 DAY AND w.week <= o.origin
    GROUP BY ALL
),
per_origin AS (
    SELECT origin, count(DISTINCT zone_id) * 168 AS cells, sum(actual) AS actual_trips,
           sum(history) / 4.0 AS forecast_trips, sum(abs(actual - history / 4.0)) AS err
    FROM cells GROUP BY origin
)
SELECT o.origin, CAST(coalesce(p.cells, 0) AS BIGINT) AS cells, CAST(coalesce(p.actual_trips, 0) AS BIGINT) AS actual_trips,
       CAST(coalesce(p.forecast_trips, 0) AS DOUBLE) AS forecast_trips, p.err / nullif(p.cells, 0) AS mae
FROM origins o LEFT JOIN per_origin p USING (origin)
