SELECT state, port_of_entry, arrivals,
       CAST(rank() OVER (PARTITION BY state ORDER BY arrivals DESC) AS INTEGER) AS port_rank,
       arrivals / sum(arrivals) OVER (PARTITION BY state)::DOUBLE AS state_share
FROM (SELECT state, port_of_entry, count(*) AS arrivals FROM fact WHERE port_of_entry IS NOT NULL GROUP BY ALL)
