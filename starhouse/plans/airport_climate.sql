WITH monthly AS (
    SELECT City, Latitude, Longitude, month(dt) AS month, avg(AverageTemperature) AS mean_temperature
    FROM temperature
    WHERE AverageTemperature IS NOT NULL AND year(dt) BETWEEN 1981 AND 2012
    GROUP BY ALL
),
cities AS (
    SELECT City, Latitude, Longitude, min(mean_temperature) AS coldest_month, max(mean_temperature) AS warmest_month,
           radians(TRY_CAST(rtrim(Latitude, 'NS') AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END) AS lat,
           radians(TRY_CAST(rtrim(Longitude, 'EW') AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END) AS lon
    FROM monthly GROUP BY City, Latitude, Longitude HAVING count(*) = 12
),
sites AS (
    SELECT DISTINCT trim(ident, ' ') AS ident, trim(coordinates, ' ') AS coordinates FROM airport_directory WHERE trim(iso_country, ' ') = 'US'
),
placed AS (
    SELECT *, TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE) AS lat, TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE) AS lon FROM sites
),
pairs AS (
    SELECT ident, coordinates, c.*, 2 * 6371 * asin(sqrt(least(1,
               sin((c.lat - radians(p.lat)) / 2) ** 2 + cos(c.lat) * cos(radians(p.lat)) * sin((c.lon - radians(p.lon)) / 2) ** 2))) AS distance_km
    FROM placed p CROSS JOIN cities c WHERE abs(p.lat) <= 90 AND abs(p.lon) <= 180
),
nearest AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY ident, coordinates ORDER BY round(distance_km, 6), City, Latitude, Longitude) = 1
)
SELECT s.ident, s.coordinates, City, Latitude, Longitude, distance_km, coldest_month, warmest_month
FROM sites s LEFT JOIN nearest n ON s.ident = n.ident AND s.coordinates = n.coordinates
