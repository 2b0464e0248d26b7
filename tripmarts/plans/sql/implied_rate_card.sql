-- Cramer's rule on the centred sums of squares and products.
, means AS (SELECT operator, avg(fare_amount) AS fare, avg(trip_miles) AS miles, avg(trip_minutes) AS minutes FROM fct GROUP BY ALL),
centred AS (
    SELECT f.operator, f.fare_amount - m.fare AS f, f.trip_miles - m.miles AS x, f.trip_minutes - m.minutes AS y
    FROM fct f JOIN means m ON m.operator = f.operator
),
sums AS (
    SELECT operator, count(*) AS n, sum(f * f) AS ff, sum(x * x) AS xx, sum(y * y) AS yy, sum(x * y) AS xy, sum(x * f) AS xf, sum(y * f) AS yf
    FROM centred GROUP BY ALL
),
rates AS (
    SELECT *, CASE WHEN xx * yy - xy * xy > 1e-12 * xx * yy THEN (xf * yy - yf * xy) / (xx * yy - xy * xy) END AS b,
           CASE WHEN xx * yy - xy * xy > 1e-12 * xx * yy THEN (yf * xx - xf * xy) / (xx * yy - xy * xy) END AS c
    FROM sums
)
SELECT r.operator, CAST(r.n AS BIGINT) AS completed_trips, m.fare - b * m.miles - c * m.minutes AS base_fare,
       b AS mile_rate, c AS minute_rate, CASE WHEN ff > 0 THEN (b * xf + c * yf) / ff END AS r_squared
FROM rates r JOIN means m ON m.operator = r.operator
