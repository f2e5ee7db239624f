SELECT port_of_entry, arrival_date, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY port_of_entry ORDER BY arrival_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS arrivals_7d
FROM (SELECT port_of_entry, arrival_date, count(*) AS arrivals FROM fact
      WHERE port_of_entry IS NOT NULL AND arrival_date IS NOT NULL GROUP BY ALL)
