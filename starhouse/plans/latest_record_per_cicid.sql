SELECT r.* FROM raw_distinct r
JOIN (SELECT cicid, max(landed_at) AS latest FROM arrival_records GROUP BY cicid) m
  ON r.cicid = m.cicid AND r.landed_at = m.latest
