-- Gap-free calendar over the pickup dates.
, days AS (
    SELECT CAST(d AS DATE) AS date_key
    FROM (SELECT min(pickup_date) AS lo, max(pickup_date) AS hi FROM conformed) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
)
SELECT date_key,
       CAST(year(date_key) AS INTEGER) AS year,
       CAST(quarter(date_key) AS INTEGER) AS quarter,
       CAST(month(date_key) AS INTEGER) AS month,
       strftime(date_key, '%B') AS month_name,
       CAST(dayofweek(date_key) AS INTEGER) AS day_of_week,
       strftime(date_key, '%A') AS day_name,
       dayofweek(date_key) IN (0, 6) AS is_weekend
FROM days
