SELECT CAST(row_number() OVER (ORDER BY arrivals DESC, port_of_entry) AS INTEGER) AS rank,
       port_of_entry, arrivals, arrivals / (SELECT count(*) FROM fact)::DOUBLE AS share
FROM (SELECT port_of_entry, count(*) AS arrivals FROM fact WHERE port_of_entry IS NOT NULL GROUP BY 1)
ORDER BY arrivals DESC, port_of_entry
LIMIT 10
