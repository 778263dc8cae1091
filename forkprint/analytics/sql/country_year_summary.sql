-- uses: footprint_star_view
SELECT area, year, iso3, region, sum(co2_total_kg) AS co2_total, sum(quantite_1000t) AS quantite_total,
       sum(if(is_animal, co2_total_kg, 0)) AS co2_animal,
       pib_per_capita, taux_urbanisation, population, surface_agricole,
       co2_total / nullif(population, 0) AS co2_per_capita, 100 * co2_animal / (co2_total + 1e-10) AS pct_animal
FROM footprint_star_view
GROUP BY area, year, iso3, region, pib_per_capita, taux_urbanisation, population, surface_agricole
