SELECT CASE WHEN age IS NULL OR age < 0 THEN NULL WHEN age >= 100 THEN 100
            ELSE CAST(floor(age / 10) * 10 AS INTEGER) END AS age_band,
       gender, count(*) AS arrivals
FROM fact GROUP BY ALL
