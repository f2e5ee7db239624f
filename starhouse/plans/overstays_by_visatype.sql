SELECT visatype, year, month, count(*) AS records, count(lim) AS with_limit,
       count(*) FILTER (WHERE dep IS NOT NULL AND lim IS NOT NULL) AS departed,
       count(*) FILTER (WHERE dep > lim) AS overstays
FROM (SELECT trim(visatype, ' ') AS visatype, TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
             TRY_CAST(trunc(i94mon) AS INTEGER) AS month,
             DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS dep,
             CAST(TRY_STRPTIME(dtaddto, '%m%d%Y') AS DATE) AS lim
      FROM raw_distinct)
GROUP BY ALL
