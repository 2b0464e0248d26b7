-- Distinct observed services and operators with their key.
SELECT DISTINCT md5(service_type || '|' || operator) AS service_key, service_type, operator, service_category
FROM conformed
