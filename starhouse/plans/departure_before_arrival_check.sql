SELECT *, CAST(arrival_date - departure_date AS INTEGER) AS days_early
FROM fact
WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date < arrival_date
