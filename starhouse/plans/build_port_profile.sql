WITH labels AS (SELECT code, min(city_name) AS label FROM ports GROUP BY code),
parsed AS (
    SELECT code,
           CASE WHEN strpos(label, ',') > 0 THEN trim(regexp_extract(label, '^(.*),[^,]*$', 1), ' ') ELSE label END AS city,
           CASE WHEN strpos(label, ',') > 0 THEN trim(regexp_extract(label, ',([^,]*)$', 1), ' ') END AS state_suffix
    FROM labels
),
counted AS (
    SELECT *,
           (SELECT max(Total_Population) FROM demographics d WHERE lower(d.City) = lower(p.city) AND d.State_Code = p.state_suffix) AS population,
           (SELECT max(Foreign_born) FROM demographics d WHERE lower(d.City) = lower(p.city) AND d.State_Code = p.state_suffix) AS foreign_born,
           (SELECT count(DISTINCT ident) FROM airport_codes a WHERE lower(a.municipality) = lower(p.city) AND a.iso_region = p.state_suffix) AS airports,
           (SELECT count(*) FROM fact f WHERE f.port_of_entry = p.code) AS arrivals
    FROM parsed p
)
SELECT *, 1000 * arrivals / nullif(population, 0)::DOUBLE AS arrivals_per_1000 FROM counted
