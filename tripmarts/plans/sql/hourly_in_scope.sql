-- Hourly rows of ranked zones.
SELECT * FROM mart_hourly WHERE zone_id IN (SELECT zone_id FROM mart_zones)
