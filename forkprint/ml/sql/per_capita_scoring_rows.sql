-- uses: build_dim_socio, resolved_countries, country_timeline
SELECT iso3, year, region, co2_per_capita
FROM (
    SELECT DISTINCT iso3, year, region
    FROM build_dim_socio JOIN resolved_countries USING (area, iso3)
    WHERE pib_per_capita + taux_urbanisation + surface_agricole IS NOT NULL AND population > 0 AND region IS NOT NULL
) LEFT JOIN country_timeline USING (iso3, year)
