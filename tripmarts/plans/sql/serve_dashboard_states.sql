-- Every state answered on its own from the marts.
, years AS (SELECT DISTINCT CAST(year(pickup_month) AS INTEGER) AS year FROM mart_market UNION ALL SELECT NULL),
boroughs AS (SELECT DISTINCT borough FROM mart_zones WHERE borough IS NOT NULL UNION ALL SELECT NULL),
services AS (SELECT DISTINCT service_category FROM mart_market UNION ALL SELECT NULL),
states AS (SELECT * FROM years, boroughs, services),
figures AS (
    SELECT s.year, s.borough, s.service_category, sum(m.completed_trips) AS trips, sum(m.observed_fare) / nullif(sum(m.fare_trip_count), 0) AS fare,
           count(DISTINCT m.operator) AS operators, min(m.pickup_month) AS first_month, max(m.pickup_month) AS last_month
    FROM states s LEFT JOIN mart_market m ON (s.year IS NULL OR year(m.pickup_month) = s.year) AND (s.borough IS NULL OR m.borough = s.borough)
        AND (s.service_category IS NULL OR m.service_category = s.service_category)
    GROUP BY ALL
),
ranked AS (
    SELECT b.borough, count(z.zone_id) AS zones, arg_min(z.zone_id, (-z.opportunity_score, coalesce(z.zone_name, '~~~'), z.zone_id)) AS best
    FROM boroughs b LEFT JOIN mart_zones z ON b.borough IS NULL OR z.borough = b.borough GROUP BY ALL
)
SELECT f.year, f.borough, f.service_category, CAST(coalesce(f.trips, 0) AS BIGINT) AS completed_trips, CAST(r.zones AS BIGINT) AS ranked_zones,
       f.fare AS avg_observed_fare, CAST(f.operators AS BIGINT) AS operators, f.first_month, f.last_month, r.best AS best_zone_id
FROM figures f JOIN ranked r ON r.borough IS NOT DISTINCT FROM f.borough
