SELECT cit_country, origin_country, cit_country = origin_country AS same_country, count(*) AS arrivals
FROM fact GROUP BY cit_country, origin_country
