-- Heat level of each cell against the busiest cell.
, cells AS (SELECT CAST(c // 24 AS INTEGER) AS day_of_week, CAST(c % 24 AS INTEGER) AS pickup_hour FROM range(168) t(c)),
sums AS (
    SELECT day_of_week, pickup_hour, sum(avg_completed_trips_per_observed_day) AS value
    FROM mart_hourly WHERE zone_id IN (SELECT zone_id FROM mart_zones) GROUP BY ALL
),
grid AS (
    SELECT c.day_of_week, c.pickup_hour, coalesce(s.value, 0.0) AS value
    FROM cells c LEFT JOIN sums s USING (day_of_week, pickup_hour)
)
SELECT day_of_week, pickup_hour, value, greatest(0.03, value / greatest(max(value) OVER (), 1)) AS level FROM grid
