-- uses: resolved_countries, first_indicator_lines
SELECT area, year, iso3, pib_per_capita, taux_urbanisation, round(population)::BIGINT AS population, surface_agricole
FROM resolved_countries JOIN first_indicator_lines USING (iso3)
WHERE year BETWEEN 1961 AND 2023
