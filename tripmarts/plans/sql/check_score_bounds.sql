-- Zones scored outside 0..100.
SELECT zone_id, opportunity_score FROM mart_zones WHERE opportunity_score < 0 OR opportunity_score > 100
