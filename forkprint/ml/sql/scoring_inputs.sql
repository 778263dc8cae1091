-- uses: production_by_item, footprint_star_view
-- What the footprint model is applied to, with defaults for missing indicators and the exact CO2.
SELECT iso3, year, item, category, quantite_1000t, region,
       coalesce(pib_per_capita, 5000) AS pib_per_capita, coalesce(taux_urbanisation, 50) AS taux_urbanisation,
       coalesce(population, 50000000) AS population, coalesce(surface_agricole, 40) AS surface_agricole,
       quantite_1000t * 1e6 * co2_total_per_kg AS exact_co2_kg
FROM production_by_item
JOIN (SELECT DISTINCT iso3, year, region, pib_per_capita, taux_urbanisation, population, surface_agricole
      FROM footprint_star_view) USING (iso3, year)
