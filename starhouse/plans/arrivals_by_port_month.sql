SELECT f.port_of_entry, p.city_name, f.year, f.month, count(*) AS arrivals
FROM fact f
LEFT JOIN (SELECT code, min(city_name) AS city_name FROM ports GROUP BY code) p ON f.port_of_entry = p.code
GROUP BY ALL
