SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS duplicate_rows FROM (
SELECT 'arrival_records' AS table_name, (SELECT count(*) FROM arrival_records) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records)) AS distinct_rows
UNION ALL
SELECT 'port_lookup' AS table_name, (SELECT count(*) FROM port_lookup) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM port_lookup)) AS distinct_rows
UNION ALL
SELECT 'country_lookup' AS table_name, (SELECT count(*) FROM country_lookup) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM country_lookup)) AS distinct_rows
UNION ALL
SELECT 'state_lookup' AS table_name, (SELECT count(*) FROM state_lookup) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM state_lookup)) AS distinct_rows
UNION ALL
SELECT 'mode_lookup' AS table_name, (SELECT count(*) FROM mode_lookup) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM mode_lookup)) AS distinct_rows
UNION ALL
SELECT 'visa_lookup' AS table_name, (SELECT count(*) FROM visa_lookup) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM visa_lookup)) AS distinct_rows
UNION ALL
SELECT 'airport_directory' AS table_name, (SELECT count(*) FROM airport_directory) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_directory)) AS distinct_rows
UNION ALL
SELECT 'city_demographics' AS table_name, (SELECT count(*) FROM city_demographics) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)) AS distinct_rows
UNION ALL
SELECT 'city_temperatures' AS table_name, (SELECT count(*) FROM city_temperatures) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM city_temperatures)) AS distinct_rows
)
