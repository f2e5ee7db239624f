SELECT code, city_name,
       CASE WHEN strpos(city_name, ',') > 0 THEN trim(regexp_extract(city_name, '^(.*),[^,]*$', 1), ' ') ELSE city_name END AS city,
       CASE WHEN strpos(city_name, ',') > 0 THEN trim(regexp_extract(city_name, ',([^,]*)$', 1), ' ') END AS state_suffix,
       coalesce((CASE WHEN strpos(city_name, ',') > 0 THEN trim(regexp_extract(city_name, ',([^,]*)$', 1), ' ') END)
                IN (SELECT state_code FROM states), false) AS suffix_is_state
FROM ports
