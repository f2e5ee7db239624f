SELECT s.state_name, v.visa, f.year, f.month, count(*) AS arrivals
FROM fact f
JOIN states s ON f.state = s.state_code
LEFT JOIN visa v ON f.visa_category = v.code
GROUP BY ALL
