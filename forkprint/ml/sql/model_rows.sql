-- uses: footprint_star_view
-- The examples of the item-level model.
SELECT area, year, item, iso3, ln(1 + co2_total_kg) AS log_co2
FROM footprint_star_view
WHERE usable AND co2_total_kg > -1 AND region IS NOT NULL
  AND pib_per_capita + taux_urbanisation + population + surface_agricole IS NOT NULL
