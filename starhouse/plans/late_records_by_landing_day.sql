SELECT landed_day, CAST(year(arr) AS INTEGER) AS arrival_year, CAST(month(arr) AS INTEGER) AS arrival_month,
       count(*) AS late_records, CAST(max(landed_day - arr) AS INTEGER) AS max_delay_days
FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_day, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arr
      FROM raw_distinct)
WHERE landed_day - arr > 7
GROUP BY ALL
