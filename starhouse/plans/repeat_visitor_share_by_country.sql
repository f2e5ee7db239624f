WITH r AS (
    SELECT TRY_CAST(trunc(admnum) AS BIGINT) AS adm, cicid, TRY_CAST(trunc(i94res) AS INTEGER) AS res
    FROM arrival_records WHERE TRY_CAST(trunc(admnum) AS BIGINT) IS NOT NULL
), t AS (
    SELECT adm, count(DISTINCT cicid) AS visits,
           (array_agg(res ORDER BY cicid, res NULLS LAST))[1] AS res
    FROM r GROUP BY adm
)
SELECT t.res AS origin_country, c.country_name, count(*) AS travellers,
       count(*) FILTER (WHERE visits >= 2) AS repeat_travellers,
       (count(*) FILTER (WHERE visits >= 2)) / count(*)::DOUBLE AS repeat_share
FROM t LEFT JOIN (SELECT country_code, min(country_name) AS country_name FROM countries GROUP BY 1) c
  ON t.res = c.country_code
GROUP BY t.res, c.country_name
