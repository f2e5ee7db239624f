SELECT cicid, count(*) AS versions, CAST(sum(copies) AS BIGINT) AS deliveries, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed,
       count(DISTINCT depdate) + max(CASE WHEN depdate IS NULL THEN 1 ELSE 0 END) > 1 AS departure_changed
FROM (SELECT *, count(*) AS copies FROM arrival_records GROUP BY ALL)
GROUP BY cicid HAVING count(*) >= 2
