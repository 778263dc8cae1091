-- uses: country_year_summary
WITH points AS (
    SELECT area, year, iso3, region, co2_per_capita, pib_per_capita, taux_urbanisation, pct_animal, surface_agricole
    FROM country_year_summary
    WHERE population > 0
      AND co2_per_capita + pib_per_capita + taux_urbanisation + pct_animal + surface_agricole IS NOT NULL
), scores(area, year, z_co2, z_gdp, z_urban, z_animal, z_farmland) AS (
    SELECT area, year,
           coalesce((COLUMNS('_') - avg(COLUMNS('_')) OVER ()) / nullif(stddev_pop(COLUMNS('_')) OVER (), 0), 0)
    FROM points
)
SELECT * FROM points JOIN scores USING (area, year)
