-- uses: resolved_countries
SELECT area, item, element, year, line_id, value AS quantite_1000t
FROM balance_long
WHERE element IN ('Food', 'Feed') AND NOT isnan(value) AND year BETWEEN 1961 AND 2023 AND item IS NOT NULL
  AND area IN (SELECT area FROM resolved_countries)
QUALIFY row_number() OVER (PARTITION BY area, item, element, year ORDER BY line_id) = 1
