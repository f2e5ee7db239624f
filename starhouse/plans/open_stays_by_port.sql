SELECT port_of_entry, year, month, count(*) AS arrivals,
       count(*) FILTER (WHERE departure_date IS NULL) AS open_stays,
       (count(*) FILTER (WHERE departure_date IS NULL)) / count(*)::DOUBLE AS open_share
FROM fact GROUP BY ALL
