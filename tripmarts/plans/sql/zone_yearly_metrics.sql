-- Trips, fare sum, fare count and airport trips per pickup zone and year.
SELECT * FROM zone_year
