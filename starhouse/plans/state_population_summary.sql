SELECT State_Code, count(*) AS cities, CAST(sum(tp) AS BIGINT) AS total_population,
       CAST(sum(fb) AS BIGINT) AS foreign_born, CAST(sum(nv) AS BIGINT) AS veterans,
       CASE WHEN sum(tp) = 0 THEN NULL ELSE sum(fb) / sum(tp)::DOUBLE END AS foreign_born_share
FROM (SELECT City, State, State_Code, max(Total_Population) AS tp, max(Foreign_born) AS fb,
             max(Number_of_Veterans) AS nv
      FROM demographics GROUP BY City, State, State_Code)
GROUP BY State_Code
