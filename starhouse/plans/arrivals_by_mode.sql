SELECT m.mode, l.mode_name, m.year, m.month, m.records
FROM (SELECT TRY_CAST(trunc(i94mode) AS INTEGER) AS mode, TRY_CAST(trunc(i94yr) AS INTEGER) AS year,
             TRY_CAST(trunc(i94mon) AS INTEGER) AS month, count(*) AS records
      FROM raw_distinct GROUP BY ALL) m
LEFT JOIN (SELECT code, min(mode_name) AS mode_name FROM modes GROUP BY code) l ON m.mode = l.code
