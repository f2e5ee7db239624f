WITH pop AS (
    SELECT State_Code, CAST(sum(tp) AS BIGINT) AS total_population
    FROM (SELECT City, State, State_Code, max(Total_Population) AS tp FROM demographics GROUP BY ALL)
    GROUP BY State_Code
)
SELECT f.state, count(*) AS arrivals, p.total_population,
       CASE WHEN p.total_population IS NULL OR p.total_population = 0 THEN NULL
            ELSE 1000.0 * count(*) / p.total_population END AS arrivals_per_1000
FROM fact f LEFT JOIN pop p ON f.state = p.State_Code
GROUP BY f.state, p.total_population
