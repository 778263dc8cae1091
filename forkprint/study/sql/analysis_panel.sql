-- uses: footprint_star_view
SELECT area, year, iso3, region, pib_per_capita, taux_urbanisation, population, surface_agricole,
       sum(co2_total_kg) AS co2_total, sum(quantite_1000t) AS production_total, co2_total / population AS co2_per_capita
FROM footprint_star_view
WHERE usable AND region IS NOT NULL AND pib_per_capita + taux_urbanisation + surface_agricole IS NOT NULL
  AND population <> 0
GROUP BY area, year, iso3, region, pib_per_capita, taux_urbanisation, population, surface_agricole
HAVING co2_per_capita > 0
