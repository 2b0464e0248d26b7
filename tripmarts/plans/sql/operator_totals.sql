-- Whole-period trips, shares and weighted fare per operator.
, per_op AS (
    SELECT operator, service_category, CAST(sum(completed_trips) AS BIGINT) AS completed_trips,
           sum(coalesce(observed_fare, 0)) AS fare, sum(coalesce(fare_trip_count, 0)) AS n
    FROM mart_market GROUP BY ALL
)
SELECT operator, service_category, completed_trips,
       completed_trips / CAST(sum(completed_trips) OVER () AS DOUBLE) AS trip_share,
       fare / nullif(n, 0) AS avg_observed_fare,
       sum(completed_trips) OVER (PARTITION BY service_category) / CAST(sum(completed_trips) OVER () AS DOUBLE) AS category_share
FROM per_op
