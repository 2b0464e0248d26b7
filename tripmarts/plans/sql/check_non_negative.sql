-- Fare rows with a negative average fare or fare per paid mile.
, fares AS (
    SELECT pickup_month, operator, sum(fare_amount) / nullif(count(fare_amount), 0) AS avg_observed_fare,
           sum(fare_amount) / nullif(sum(CASE WHEN trip_miles > 0 THEN trip_miles END), 0) AS fare_per_paid_mile
    FROM fct GROUP BY pickup_month, operator, service_category
)
SELECT * FROM fares WHERE avg_observed_fare < 0 OR fare_per_paid_mile < 0
