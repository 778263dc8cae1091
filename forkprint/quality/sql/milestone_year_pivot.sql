-- uses: socio_gap_fill, meat_footprint
SELECT measure, iso3, max(value) FILTER (year = 1990) AS y1990, max(value) FILTER (year = 2000) AS y2000,
       max(value) FILTER (year = 2010) AS y2010, max(value) FILTER (year = 2020) AS y2020
FROM (
    SELECT 'pib_per_capita' AS measure, iso3, year, pib_per_capita AS value FROM socio_gap_fill
    UNION ALL SELECT 'population', iso3, year, population FROM socio_gap_fill
    UNION ALL SELECT 'total_meat_kg_per_cap', iso3, year, total_meat_kg_per_cap FROM meat_footprint
    UNION ALL SELECT 'total_meat_co2_per_cap', iso3, year, total_meat_co2_per_cap FROM meat_footprint
)
WHERE year IN (1990, 2000, 2010, 2020)
GROUP BY ALL
