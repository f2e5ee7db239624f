states AS (
    SELECT DISTINCT trim(state_code, ' ') AS state_code, trim(state_name, ' ') AS state_name
    FROM state_lookup
),
countries AS (
    SELECT DISTINCT TRY_CAST(country_code AS INTEGER) AS country_code, trim(country_name, ' ') AS country_name
    FROM country_lookup
),
visa AS (
    SELECT DISTINCT TRY_CAST(code AS INTEGER) AS code, trim(visa, ' ') AS visa FROM visa_lookup
),
modes AS (
    SELECT DISTINCT TRY_CAST(code AS INTEGER) AS code, trim(mode_name, ' ') AS mode_name FROM mode_lookup
),
ports AS (
    SELECT DISTINCT trim(code, ' ') AS code, trim(city_name, ' ') AS city_name FROM port_lookup
),
demographics AS (
    SELECT DISTINCT trim(city, ' ') AS City, trim(state, ' ') AS State, median_age AS Median_Age,
           male_population AS Male_Population, female_population AS Female_Population,
           total_population AS Total_Population, number_of_veterans AS Number_of_Veterans,
           foreign_born AS Foreign_born, average_household_size AS Average_Household_Size,
           trim(state_code, ' ') AS State_Code, trim(race, ' ') AS Race, race_count AS Count
    FROM city_demographics
),
temperature AS (
    SELECT DISTINCT CAST(TRY_STRPTIME(trim(dt, ' '), '%Y-%m-%d') AS DATE) AS dt,
           AverageTemperature, AverageTemperatureUncertainty, trim(City, ' ') AS City,
           trim(Country, ' ') AS Country, trim(Latitude, ' ') AS Latitude, trim(Longitude, ' ') AS Longitude
    FROM city_temperatures
    WHERE trim(Country, ' ') = 'United States'
),
airport_codes AS (
    SELECT DISTINCT trim(ident, ' ') AS ident, trim(type, ' ') AS type, trim(name, ' ') AS name,
           CAST(elevation_ft AS FLOAT) AS elevation_ft, trim(iso_country, ' ') AS iso_country,
           substring(trim(iso_region, ' '), 4, 2) AS iso_region, trim(municipality, ' ') AS municipality
    FROM airport_directory
    WHERE trim(iso_country, ' ') = 'US'
),
typed AS (
    SELECT TRY_CAST(trunc(cicid) AS INTEGER) AS cic_id,
           DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
           TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_category,
           trim(visatype, ' ') AS visatype,
           TRY_CAST(trunc(i94res) AS INTEGER) AS origin_country,
           TRY_CAST(trunc(i94cit) AS INTEGER) AS cit_country,
           trim(i94addr, ' ') AS state,
           TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
           TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year,
           trim(gender, ' ') AS gender,
           DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure_date,
           trim(i94port, ' ') AS port_of_entry,
           TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
           TRY_CAST(trunc(i94mon) AS INTEGER) AS month
    FROM arrival_records
),
fact AS (
    SELECT DISTINCT * FROM typed
    WHERE state IN (SELECT state_code FROM states)
      AND origin_country IN (SELECT country_code FROM countries)
      AND cit_country IN (SELECT country_code FROM countries)
),
raw_distinct AS (
    SELECT DISTINCT * FROM arrival_records
),
