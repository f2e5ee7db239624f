SELECT State_Code, Race, people,
       CASE WHEN sum(people) OVER (PARTITION BY State_Code) = 0 THEN NULL
            ELSE people / (sum(people) OVER (PARTITION BY State_Code))::DOUBLE END AS share
FROM (SELECT State_Code, Race, CAST(sum(Count) AS BIGINT) AS people FROM demographics GROUP BY ALL)
