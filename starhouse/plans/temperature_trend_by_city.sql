WITH annual AS (
    SELECT City, Latitude, Longitude, year(dt) AS y, avg(AverageTemperature) AS t
    FROM temperature
    WHERE dt IS NOT NULL AND AverageTemperature IS NOT NULL AND year(dt) BETWEEN 1900 AND 2012
    GROUP BY ALL HAVING count(DISTINCT month(dt)) = 12
)
SELECT City, Latitude, Longitude, count(*) AS complete_years, CAST(min(y) AS INTEGER) AS first_year,
       CAST(max(y) AS INTEGER) AS last_year, 10 * regr_slope(t, y) AS trend_per_decade
FROM annual GROUP BY ALL HAVING count(*) >= 20
