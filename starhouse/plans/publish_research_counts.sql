WITH newest AS (SELECT cicid AS id, max(landed_at) AS latest FROM arrival_records GROUP BY cicid),
records AS (
    SELECT cicid, TRY_CAST(trunc(admnum) AS BIGINT) AS traveller, TRY_CAST(trunc(i94res) AS INTEGER) AS origin_country, trim(i94addr, ' ') AS state,
           TRY_CAST(trunc(i94yr) AS INTEGER) AS year, TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
           TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_category, trim(gender, ' ') AS gender
    FROM arrival_records JOIN newest ON cicid = id AND landed_at = latest
    WHERE trim(i94addr, ' ') IN (SELECT state_code FROM states)
      AND TRY_CAST(trunc(i94res) AS INTEGER) IN (SELECT country_code FROM countries)
      AND TRY_CAST(trunc(i94cit) AS INTEGER) IN (SELECT country_code FROM countries)
      AND TRY_CAST(trunc(admnum) AS BIGINT) IS NOT NULL
),
level1 AS (SELECT *, count(DISTINCT traveller) OVER (PARTITION BY origin_country, state, year, month, visa_category, gender) AS n FROM records),
level2 AS (
    SELECT * REPLACE (NULL AS gender, count(DISTINCT traveller) OVER (PARTITION BY origin_country, state, year, month, visa_category) AS n)
    FROM level1 WHERE n < 10
),
level3 AS (
    SELECT * REPLACE (NULL AS visa_category, count(DISTINCT traveller) OVER (PARTITION BY origin_country, state, year, month) AS n)
    FROM level2 WHERE n < 10
),
level4 AS (
    SELECT * REPLACE (NULL AS year, NULL AS month, count(DISTINCT traveller) OVER (PARTITION BY origin_country, state) AS n)
    FROM level3 WHERE n < 10
),
level5 AS (SELECT * REPLACE (NULL AS state, count(DISTINCT traveller) OVER (PARTITION BY origin_country) AS n) FROM level4 WHERE n < 10),
told AS (
    SELECT 1 AS level, * FROM level1 UNION ALL SELECT 2, * FROM level2 UNION ALL SELECT 3, * FROM level3
    UNION ALL SELECT 4, * FROM level4 UNION ALL SELECT 5, * FROM level5
)
SELECT level, origin_country, state, year, month, visa_category, gender, count(DISTINCT cicid) AS arrivals, count(DISTINCT traveller) AS travellers
FROM told WHERE n >= 10 GROUP BY ALL
