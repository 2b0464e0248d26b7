-- Latest-year scores with their labels.
SELECT zone_id, borough, zone_name, analysis_year, opportunity_score FROM mart_zones
