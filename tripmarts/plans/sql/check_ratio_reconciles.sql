-- Market rows whose stored ratios differ from their parts.
SELECT pickup_month, borough, operator, 'avg_observed_fare' AS ratio, avg_observed_fare AS stored,
       observed_fare / nullif(CAST(fare_trip_count AS DOUBLE), 0) AS recomputed
FROM mart_market WHERE abs(avg_observed_fare - observed_fare / nullif(CAST(fare_trip_count AS DOUBLE), 0)) > 1e-6
UNION ALL
SELECT pickup_month, borough, operator, 'fare_per_paid_mile', fare_per_paid_mile, observed_fare / nullif(paid_miles, 0)
FROM mart_market WHERE abs(fare_per_paid_mile - observed_fare / nullif(paid_miles, 0)) > 1e-6
