SELECT *, CAST(year - birth_year - age AS INTEGER) AS difference
FROM fact
WHERE age IS NOT NULL AND birth_year IS NOT NULL AND year IS NOT NULL AND abs(year - birth_year - age) > 1
