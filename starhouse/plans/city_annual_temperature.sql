SELECT City, Latitude, Longitude, CAST(year(dt) AS INTEGER) AS year, count(AverageTemperature) AS readings,
       avg(AverageTemperature) AS avg_temperature, avg(AverageTemperatureUncertainty) AS avg_uncertainty
FROM temperature WHERE dt IS NOT NULL
GROUP BY ALL
