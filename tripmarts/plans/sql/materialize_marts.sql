-- Relations of a build and whether each is stored.
SELECT relation, kind FROM (VALUES
    ('dim_zone', 'table'), ('dim_service', 'table'), ('dim_date', 'table'), ('market_overview', 'table'),
    ('fare_positioning', 'table'), ('hourly_demand', 'table'), ('market_concentration', 'table'),
    ('zone_opportunity', 'table'), ('stage_taxi_trips', 'view'), ('stage_app_trips', 'view'),
    ('conformed_trips', 'view'), ('zone_yearly_metrics', 'view'), ('fct_trips', 'view')) t(relation, kind)
