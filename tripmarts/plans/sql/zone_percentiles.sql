-- Unrounded percentile components of latest-year zones, lookup ignored.
, latest AS (
    SELECT * FROM zone_year WHERE pickup_year = (SELECT max(pickup_year) FROM zone_year)
),
population AS (
    SELECT l.zone_id, l.completed_trips,
           (l.completed_trips - p.completed_trips) / CAST(p.completed_trips AS DOUBLE) AS growth,
           l.observed_fare / nullif(l.fare_trip_count, 0) AS avg_fare,
           l.airport_trips / CAST(l.completed_trips AS DOUBLE) AS airport_share
    FROM latest l
    LEFT JOIN zone_year p ON p.zone_id = l.zone_id AND p.pickup_year = l.pickup_year - 1
)
SELECT zone_id,
       100.0 * percent_rank() OVER (ORDER BY completed_trips ASC NULLS LAST) AS activity_component,
       100.0 * percent_rank() OVER (ORDER BY coalesce(growth, 0) ASC NULLS LAST) AS growth_component,
       100.0 * percent_rank() OVER (ORDER BY avg_fare ASC NULLS LAST) AS fare_component,
       100.0 * percent_rank() OVER (ORDER BY airport_share ASC NULLS LAST) AS airport_component
FROM population
