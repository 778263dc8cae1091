-- The first line of every country code and year, with NaN as null.
SELECT iso3, year,
       nullif(pib_per_capita, 'NaN') AS pib_per_capita, nullif(taux_urbanisation, 'NaN') AS taux_urbanisation,
       nullif(population, 'NaN') AS population, nullif(surface_agricole, 'NaN') AS surface_agricole
FROM socio_series
WHERE iso3 IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY iso3, year ORDER BY line_id) = 1
