-- The eight best-ranked zones.
SELECT * FROM (
    SELECT zone_id, zone_name, borough, opportunity_score,
           row_number() OVER (ORDER BY opportunity_score DESC NULLS LAST, zone_name COLLATE C ASC NULLS LAST, zone_id) AS position
    FROM mart_zones
) r WHERE position <= 8
