-- uses: footprint_star_view
SELECT iso3, year, sum(co2_total_kg) AS co2_total, population, co2_total / nullif(population, 0) AS co2_per_capita
FROM footprint_star_view
GROUP BY iso3, year, population
