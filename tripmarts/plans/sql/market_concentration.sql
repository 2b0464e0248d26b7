-- Yearly Herfindahl-Hirschman index of operator trip shares.
, grouped AS (
    SELECT pickup_year, operator, count(*) AS n FROM fct GROUP BY ALL
),
shares AS (
    SELECT pickup_year, n, n / CAST(sum(n) OVER (PARTITION BY pickup_year) AS DOUBLE) AS share FROM grouped
)
SELECT pickup_year,
       round(sum(share * share) * 10000, 0) AS completed_trip_hhi,
       CAST(sum(n) AS BIGINT) AS completed_trips
FROM shares
GROUP BY pickup_year
