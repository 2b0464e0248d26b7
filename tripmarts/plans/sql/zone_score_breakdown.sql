-- Components of the best-ranked zone.
, best AS (
    SELECT * FROM mart_zones
    ORDER BY opportunity_score DESC NULLS LAST, zone_name COLLATE C ASC NULLS LAST, zone_id LIMIT 1
)
SELECT zone_id, 'activity' AS component, 0.35 AS weight, activity_component AS value, opportunity_score FROM best
UNION ALL SELECT zone_id, 'growth', 0.30, growth_component, opportunity_score FROM best
UNION ALL SELECT zone_id, 'fare', 0.20, fare_component, opportunity_score FROM best
UNION ALL SELECT zone_id, 'airport', 0.15, airport_component, opportunity_score FROM best
