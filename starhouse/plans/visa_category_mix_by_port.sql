SELECT port_of_entry,
       count(*) FILTER (WHERE visa_category = 1) AS visa_1,
       count(*) FILTER (WHERE visa_category = 2) AS visa_2,
       count(*) FILTER (WHERE visa_category = 3) AS visa_3,
       count(*) FILTER (WHERE visa_category IS NULL OR visa_category NOT IN (1, 2, 3)) AS visa_other,
       count(*) AS total
FROM fact GROUP BY port_of_entry
