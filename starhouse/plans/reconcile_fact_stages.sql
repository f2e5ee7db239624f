SELECT 1 AS step, 'raw' AS stage, (SELECT count(*) FROM arrival_records) AS row_count
UNION ALL SELECT 2, 'state', (SELECT count(*) FROM typed WHERE state IN (SELECT state_code FROM states))
UNION ALL SELECT 3, 'origin_country', (SELECT count(*) FROM typed WHERE state IN (SELECT state_code FROM states)
    AND origin_country IN (SELECT country_code FROM countries))
UNION ALL SELECT 4, 'cit_country', (SELECT count(*) FROM typed WHERE state IN (SELECT state_code FROM states)
    AND origin_country IN (SELECT country_code FROM countries) AND cit_country IN (SELECT country_code FROM countries))
UNION ALL SELECT 5, 'deduplicated', (SELECT count(*) FROM fact)
