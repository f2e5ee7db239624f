WITH m AS (SELECT state, year, month, count(*) AS arrivals, year * 12 + month - 1 AS idx
           FROM fact WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY state, year, month)
SELECT a.state, a.year, a.month, a.arrivals, b.arrivals AS prev_arrivals,
       100.0 * (a.arrivals - b.arrivals) / b.arrivals AS change_pct
FROM m a LEFT JOIN m b ON a.state = b.state AND b.idx = a.idx - 1
