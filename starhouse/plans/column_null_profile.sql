SELECT 'airport_directory' AS table_name, 'ident' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "ident" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "ident") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'type' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "type" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "type") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "name" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "name") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'elevation_ft' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "elevation_ft" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("elevation_ft")) AS BIGINT) AS nan_count, count(DISTINCT "elevation_ft") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'continent' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "continent" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "continent") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'iso_country' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "iso_country" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "iso_country") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'iso_region' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "iso_region" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "iso_region") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'municipality' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "municipality" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "municipality") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'gps_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "gps_code" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "gps_code") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'iata_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "iata_code" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "iata_code") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'local_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "local_code" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "local_code") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'airport_directory' AS table_name, 'coordinates' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "coordinates" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "coordinates") AS distinct_values FROM airport_directory
UNION ALL
SELECT 'port_lookup' AS table_name, 'code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "code" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "code") AS distinct_values FROM port_lookup
UNION ALL
SELECT 'port_lookup' AS table_name, 'city_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "city_name" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "city_name") AS distinct_values FROM port_lookup
UNION ALL
SELECT 'country_lookup' AS table_name, 'country_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "country_code" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "country_code") AS distinct_values FROM country_lookup
UNION ALL
SELECT 'country_lookup' AS table_name, 'country_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "country_name" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "country_name") AS distinct_values FROM country_lookup
UNION ALL
SELECT 'city_demographics' AS table_name, 'city' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "city" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "city") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "state" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "state") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'median_age' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "median_age" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("median_age")) AS BIGINT) AS nan_count, count(DISTINCT "median_age") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'male_population' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "male_population" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "male_population") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'female_population' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "female_population" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "female_population") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'total_population' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "total_population" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "total_population") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'number_of_veterans' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "number_of_veterans" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "number_of_veterans") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'foreign_born' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "foreign_born" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "foreign_born") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'average_household_size' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "average_household_size" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("average_household_size")) AS BIGINT) AS nan_count, count(DISTINCT "average_household_size") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'state_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "state_code" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "state_code") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'race' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "race" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "race") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'city_demographics' AS table_name, 'race_count' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "race_count" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "race_count") AS distinct_values FROM city_demographics
UNION ALL
SELECT 'mode_lookup' AS table_name, 'code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "code" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "code") AS distinct_values FROM mode_lookup
UNION ALL
SELECT 'mode_lookup' AS table_name, 'mode_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "mode_name" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "mode_name") AS distinct_values FROM mode_lookup
UNION ALL
SELECT 'state_lookup' AS table_name, 'state_code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "state_code" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "state_code") AS distinct_values FROM state_lookup
UNION ALL
SELECT 'state_lookup' AS table_name, 'state_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "state_name" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "state_name") AS distinct_values FROM state_lookup
UNION ALL
SELECT 'city_temperatures' AS table_name, 'dt' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "dt" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "dt") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'AverageTemperature' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "AverageTemperature" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("AverageTemperature")) AS BIGINT) AS nan_count, count(DISTINCT "AverageTemperature") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'AverageTemperatureUncertainty' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "AverageTemperatureUncertainty" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("AverageTemperatureUncertainty")) AS BIGINT) AS nan_count, count(DISTINCT "AverageTemperatureUncertainty") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'City' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "City" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "City") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Country" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "Country") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'Latitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Latitude" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "Latitude") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'city_temperatures' AS table_name, 'Longitude' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "Longitude" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "Longitude") AS distinct_values FROM city_temperatures
UNION ALL
SELECT 'visa_lookup' AS table_name, 'code' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "code" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "code") AS distinct_values FROM visa_lookup
UNION ALL
SELECT 'visa_lookup' AS table_name, 'visa' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "visa" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "visa") AS distinct_values FROM visa_lookup
UNION ALL
SELECT 'arrival_records' AS table_name, 'cicid' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "cicid" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("cicid")) AS BIGINT) AS nan_count, count(DISTINCT "cicid") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'i94yr' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "i94yr" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94yr")) AS BIGINT) AS nan_count, count(DISTINCT "i94yr") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'i94mon' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "i94mon" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94mon")) AS BIGINT) AS nan_count, count(DISTINCT "i94mon") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'i94cit' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "i94cit" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94cit")) AS BIGINT) AS nan_count, count(DISTINCT "i94cit") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'i94res' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "i94res" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94res")) AS BIGINT) AS nan_count, count(DISTINCT "i94res") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'i94port' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "i94port" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "i94port") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'arrdate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "arrdate" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("arrdate")) AS BIGINT) AS nan_count, count(DISTINCT "arrdate") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'i94mode' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "i94mode" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94mode")) AS BIGINT) AS nan_count, count(DISTINCT "i94mode") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'i94addr' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "i94addr" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "i94addr") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'depdate' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "depdate" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("depdate")) AS BIGINT) AS nan_count, count(DISTINCT "depdate") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'i94bir' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "i94bir" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94bir")) AS BIGINT) AS nan_count, count(DISTINCT "i94bir") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'i94visa' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "i94visa" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("i94visa")) AS BIGINT) AS nan_count, count(DISTINCT "i94visa") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'dtadfile' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "dtadfile" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "dtadfile") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'visapost' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "visapost" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "visapost") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'occup' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "occup" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "occup") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'entdepa' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "entdepa" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "entdepa") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'entdepd' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "entdepd" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "entdepd") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'matflag' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "matflag" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "matflag") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'biryear' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "biryear" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("biryear")) AS BIGINT) AS nan_count, count(DISTINCT "biryear") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'dtaddto' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "dtaddto" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "dtaddto") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'gender' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "gender" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "gender") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'airline' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "airline" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "airline") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'admnum' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "admnum" IS NULL) AS null_count, CAST(count(*) FILTER (WHERE isnan("admnum")) AS BIGINT) AS nan_count, count(DISTINCT "admnum") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'fltno' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "fltno" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "fltno") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'visatype' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "visatype" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "visatype") AS distinct_values FROM arrival_records
UNION ALL
SELECT 'arrival_records' AS table_name, 'landed_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE "landed_at" IS NULL) AS null_count, CAST(0 AS BIGINT) AS nan_count, count(DISTINCT "landed_at") AS distinct_values FROM arrival_records
