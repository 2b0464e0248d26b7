-- Hashed keys of the four grains with the text each one hashes.
, texts AS (
    SELECT DISTINCT 'service' AS grain, concat_ws('|', service_type, operator) AS key_text FROM fct
    UNION SELECT DISTINCT 'fare', concat_ws('|', strftime(pickup_month, '%Y-%m-%d'), operator) FROM fct
    UNION SELECT DISTINCT 'demand', concat_ws('|', pickup_zone_id, pickup_day_of_week, pickup_hour) FROM fct
    UNION SELECT DISTINCT 'market', concat_ws('|', strftime(f.pickup_month, '%Y-%m-%d'), z.borough, f.operator)
    FROM fct f JOIN dim_zone z ON z.zone_id = f.pickup_zone_id
)
SELECT grain, key_text, md5(key_text) AS grain_key FROM texts
