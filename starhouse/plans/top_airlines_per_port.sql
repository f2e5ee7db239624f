SELECT port_of_entry, airline_rank, airline, records FROM (
    SELECT port_of_entry, airline, records,
           CAST(row_number() OVER (PARTITION BY port_of_entry ORDER BY records DESC, airline) AS INTEGER) AS airline_rank
    FROM (SELECT trim(i94port, ' ') AS port_of_entry, trim(airline, ' ') AS airline, count(*) AS records
          FROM raw_distinct WHERE i94port IS NOT NULL AND airline IS NOT NULL GROUP BY ALL))
WHERE airline_rank <= 3
