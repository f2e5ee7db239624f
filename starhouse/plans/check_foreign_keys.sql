SELECT 'arrivals' AS fact_table, k.fact_column, k.dim_table, k.dim_column,
       coalesce(o.orphan_keys, 0) AS orphan_keys, coalesce(o.has_null_key, false) AS has_null_key,
       coalesce(o.orphan_keys, 0) = 0 AS passed
FROM (VALUES ('visa_category', 'visa', 'code'), ('origin_country', 'countries', 'country_code'),
             ('cit_country', 'countries', 'country_code'), ('port_of_entry', 'ports', 'code'),
             ('state', 'demographics', 'State_Code')) k(fact_column, dim_table, dim_column)
LEFT JOIN (
    SELECT fact_column, count(*) AS orphan_keys, bool_or(v IS NULL) AS has_null_key FROM (
        SELECT DISTINCT 'visa_category' AS fact_column, CAST(visa_category AS VARCHAR) AS v FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM visa d WHERE d.code = f.visa_category)
        UNION ALL SELECT DISTINCT 'origin_country', CAST(origin_country AS VARCHAR) FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM countries d WHERE d.country_code = f.origin_country)
        UNION ALL SELECT DISTINCT 'cit_country', CAST(cit_country AS VARCHAR) FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM countries d WHERE d.country_code = f.cit_country)
        UNION ALL SELECT DISTINCT 'port_of_entry', port_of_entry FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM ports d WHERE d.code = f.port_of_entry)
        UNION ALL SELECT DISTINCT 'state', state FROM fact f
        WHERE NOT EXISTS (SELECT 1 FROM demographics d WHERE d.State_Code = f.state)
    ) GROUP BY fact_column
) o ON o.fact_column = k.fact_column
