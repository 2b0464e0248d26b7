-- Operator shares of trips per year.
, grouped AS (
    SELECT pickup_year, operator, CAST(count(*) AS BIGINT) AS completed_trips FROM fct GROUP BY ALL
)
SELECT pickup_year, operator, completed_trips,
       completed_trips / CAST(sum(completed_trips) OVER (PARTITION BY pickup_year) AS DOUBLE) AS share
FROM grouped
