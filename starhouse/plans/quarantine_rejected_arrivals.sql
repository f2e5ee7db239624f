SELECT *, CASE WHEN state IS NULL OR state NOT IN (SELECT state_code FROM states) THEN 'state'
               WHEN origin_country IS NULL OR origin_country NOT IN (SELECT country_code FROM countries) THEN 'origin_country'
               ELSE 'cit_country' END AS reject_reason
FROM typed
WHERE state IS NULL OR state NOT IN (SELECT state_code FROM states)
   OR origin_country IS NULL OR origin_country NOT IN (SELECT country_code FROM countries)
   OR cit_country IS NULL OR cit_country NOT IN (SELECT country_code FROM countries)
