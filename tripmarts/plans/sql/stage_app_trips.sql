-- Staged app trips.
SELECT * FROM staged_app
