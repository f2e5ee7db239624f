SELECT f.origin_country, c.country_name, count(*) AS arrivals, count(*) / (SELECT count(*) FROM fact)::DOUBLE AS share
FROM fact f
LEFT JOIN (SELECT country_code, min(country_name) AS country_name FROM countries GROUP BY 1) c
  ON f.origin_country = c.country_code
GROUP BY f.origin_country, c.country_name
