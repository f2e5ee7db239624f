WITH r AS (SELECT * FROM temperature WHERE dt IS NOT NULL AND AverageTemperature IS NOT NULL),
base AS (SELECT City, Latitude, Longitude, month(dt) AS m, avg(AverageTemperature) AS baseline
         FROM r WHERE year(dt) BETWEEN 1951 AND 1980 GROUP BY ALL)
SELECT r.City, r.Latitude, r.Longitude, r.dt, r.AverageTemperature, b.baseline,
       r.AverageTemperature - b.baseline AS anomaly
FROM r JOIN base b ON r.City = b.City AND r.Latitude = b.Latitude AND r.Longitude = b.Longitude AND month(r.dt) = b.m
