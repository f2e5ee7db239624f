SELECT DISTINCT 'states' AS dim_table, state_code AS member FROM states
WHERE state_code NOT IN (SELECT state FROM fact WHERE state IS NOT NULL)
UNION ALL
SELECT DISTINCT 'countries', CAST(country_code AS VARCHAR) FROM countries
WHERE country_code NOT IN (SELECT origin_country FROM fact WHERE origin_country IS NOT NULL)
  AND country_code NOT IN (SELECT cit_country FROM fact WHERE cit_country IS NOT NULL)
UNION ALL
SELECT DISTINCT 'visa', CAST(code AS VARCHAR) FROM visa
WHERE code NOT IN (SELECT visa_category FROM fact WHERE visa_category IS NOT NULL)
UNION ALL
SELECT DISTINCT 'ports', code FROM ports
WHERE code NOT IN (SELECT port_of_entry FROM fact WHERE port_of_entry IS NOT NULL)
