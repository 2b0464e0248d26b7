-- Scores under the current weights and under equal ones.
, parts AS (
    SELECT zone_id, percent_rank() OVER (ORDER BY completed_trips) * 100.0 AS a, percent_rank() OVER (ORDER BY growth) * 100.0 AS g,
           percent_rank() OVER (ORDER BY fare NULLS LAST) * 100.0 AS f, percent_rank() OVER (ORDER BY airport) * 100.0 AS p
    FROM (
        SELECT l.zone_id, l.completed_trips, coalesce((l.completed_trips - b.completed_trips) / CAST(b.completed_trips AS DOUBLE), 0) AS growth,
               l.observed_fare / nullif(l.fare_trip_count, 0) AS fare, l.airport_trips / CAST(l.completed_trips AS DOUBLE) AS airport
        FROM zone_year l LEFT JOIN zone_year b ON b.zone_id = l.zone_id AND b.pickup_year = l.pickup_year - 1
        WHERE l.pickup_year = (SELECT max(pickup_year) FROM zone_year)
    ) z
),
scores AS (
    SELECT p.zone_id, z.borough, z.zone_name, round(0.35 * a + 0.30 * g + 0.20 * f + 0.15 * p, 2) AS current_score,
           round(0.25 * a + 0.25 * g + 0.25 * f + 0.25 * p, 2) AS proposed_score
    FROM parts p JOIN dim_zone z ON z.zone_id = p.zone_id
),
positions AS (
    SELECT *, row_number() OVER (ORDER BY current_score DESC, zone_name NULLS LAST, zone_id) AS current_position,
           row_number() OVER (ORDER BY proposed_score DESC, zone_name NULLS LAST, zone_id) AS proposed_position
    FROM scores
)
SELECT *, current_position - proposed_position AS position_change FROM positions
