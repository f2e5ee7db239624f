SELECT f.cit_country, c.country_name, f.gender, f.year, f.month, count(*) AS arrivals
FROM fact f
LEFT JOIN (SELECT country_code, min(country_name) AS country_name FROM countries GROUP BY 1) c
  ON f.cit_country = c.country_code
GROUP BY ALL
