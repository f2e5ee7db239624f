SELECT City, Latitude, Longitude, CAST(month(dt) AS INTEGER) AS month, count(*) AS years,
       avg(AverageTemperature) AS mean_temperature, min(AverageTemperature) AS min_temperature,
       max(AverageTemperature) AS max_temperature
FROM temperature
WHERE dt IS NOT NULL AND AverageTemperature IS NOT NULL AND year(dt) BETWEEN 1981 AND 2012
GROUP BY ALL
