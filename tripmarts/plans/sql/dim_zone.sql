-- The zone dimension.
SELECT * FROM dim_zone
