-- Latest-year zone opportunity scores: percentile components over all latest-year zones,
-- weighted and rounded, then labelled from the zone dimension.
, latest AS (
    SELECT * FROM zone_year WHERE pickup_year = (SELECT max(pickup_year) FROM zone_year)
),
population AS (
    SELECT
        l.zone_id,
        l.pickup_year,
        l.completed_trips,
        p.completed_trips AS prior_year_completed_trips,
        (l.completed_trips - p.completed_trips) / CAST(p.completed_trips AS DOUBLE) AS yoy_completed_trip_growth,
        l.observed_fare / nullif(l.fare_trip_count, 0) AS avg_observed_fare,
        l.airport_trips / CAST(nullif(l.completed_trips, 0) AS DOUBLE) AS airport_trip_share
    FROM latest l
    LEFT JOIN zone_year p ON p.zone_id = l.zone_id AND p.pickup_year = l.pickup_year - 1
),
components AS (
    SELECT
        *,
        100.0 * percent_rank() OVER (ORDER BY completed_trips ASC NULLS LAST) AS a,
        100.0 * percent_rank() OVER (ORDER BY coalesce(yoy_completed_trip_growth, 0) ASC NULLS LAST) AS g,
        100.0 * percent_rank() OVER (ORDER BY avg_observed_fare ASC NULLS LAST) AS f,
        100.0 * percent_rank() OVER (ORDER BY airport_trip_share ASC NULLS LAST) AS p
    FROM population
)
SELECT
    c.zone_id,
    z.borough,
    z.zone_name,
    c.pickup_year AS analysis_year,
    c.completed_trips,
    c.prior_year_completed_trips,
    c.yoy_completed_trip_growth,
    c.avg_observed_fare,
    c.airport_trip_share,
    round(c.a, 2) AS activity_component,
    round(c.g, 2) AS growth_component,
    round(c.f, 2) AS fare_component,
    round(c.p, 2) AS airport_component,
    round(0.35 * c.a + 0.30 * c.g + 0.20 * c.f + 0.15 * c.p, 2) AS opportunity_score
FROM components c
JOIN dim_zone z ON z.zone_id = c.zone_id
