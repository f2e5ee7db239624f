SELECT visa_category, count(*) AS trips, avg(departure_date - arrival_date) AS avg_stay_days,
       CAST(min(departure_date - arrival_date) AS INTEGER) AS min_stay_days,
       CAST(max(departure_date - arrival_date) AS INTEGER) AS max_stay_days
FROM fact
WHERE arrival_date IS NOT NULL AND departure_date IS NOT NULL AND departure_date >= arrival_date
GROUP BY visa_category
