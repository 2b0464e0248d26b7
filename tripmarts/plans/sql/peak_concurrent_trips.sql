-- Every start of a trip, or midnight if it was carried over, against all trips under way at that instant.
, days AS (
    SELECT operator, pickup_at, dropoff_at,
           unnest(generate_series(date_trunc('day', pickup_at), dropoff_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight
    FROM fct
),
under_way AS (
    SELECT operator, CAST(midnight AS DATE) AS day, greatest(pickup_at, midnight) AS started, dropoff_at AS ended FROM days
),
instants AS (
    SELECT a.operator, a.day, a.started, count(*) AS n
    FROM (SELECT DISTINCT operator, day, started FROM under_way) a
    JOIN under_way b ON b.operator = a.operator AND b.day = a.day AND b.started <= a.started AND b.ended > a.started
    GROUP BY ALL
),
peaks AS (SELECT operator, day, max(n) AS peak FROM instants GROUP BY ALL)
SELECT i.operator, i.day, CAST(any_value(i.n) AS BIGINT) AS peak_trips, CAST(min(i.started) AS TIMESTAMP) AS peak_at
FROM instants i JOIN peaks p ON p.operator = i.operator AND p.day = i.day AND p.peak = i.n
GROUP BY i.operator, i.day
