SELECT landed_at, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, count(DISTINCT cicid) AS distinct_cicid,
       CAST(coalesce(sum(copies) FILTER (WHERE CAST(timezone('UTC', landed_at) AS DATE) - (DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) > 7), 0) AS BIGINT) AS late_rows,
       min(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS min_arrival,
       max(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS max_arrival
FROM (SELECT *, count(*) AS copies FROM arrival_records GROUP BY ALL)
GROUP BY landed_at
