-- Raw taxi rows with a pickup inside the default window.
SELECT * FROM yellow_trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2023-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2026-01-01 00:00:00'
