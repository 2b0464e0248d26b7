-- Staged taxi trips.
SELECT * FROM staged_taxi
