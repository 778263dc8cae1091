-- uses: indicators_side_by_side, area_code_coverage, country_list_scan
WITH cells AS (
    SELECT iso3, year, indicator, value, row_number() OVER (PARTITION BY iso3, indicator ORDER BY year) AS step
    FROM indicators_side_by_side
    UNPIVOT INCLUDE NULLS (value FOR indicator IN (pib_per_capita, taux_urbanisation, population, surface_agricole))
), filled AS (
    SELECT *, CASE WHEN step BETWEEN min(step) FILTER (value IS NOT NULL) OVER series
                                 AND max(step) FILTER (value IS NOT NULL) OVER series
                   THEN fill(value) OVER (series ORDER BY step) END AS result
    FROM cells
    WINDOW series AS (PARTITION BY iso3, indicator)
)
SELECT iso3, area, region_wb, year,
       max(result) FILTER (indicator = 'pib_per_capita') AS pib_per_capita,
       max(result) FILTER (indicator = 'taux_urbanisation') AS taux_urbanisation,
       max(result) FILTER (indicator = 'population') AS population,
       max(result) FILTER (indicator = 'surface_agricole') AS surface_agricole,
       (count(result) - count(value))::INT AS n_filled
FROM filled
JOIN (SELECT iso3, min(area) AS area FROM area_code_coverage GROUP BY iso3) USING (iso3)
LEFT JOIN country_list_scan USING (iso3)
GROUP BY ALL
