-- uses: build_fact_footprint, resolved_countries, matched_products, build_dim_socio
SELECT area, year, item, country.iso3, region, year // 10 * 10 AS decade, category,
       quantite_1000t, co2_total_kg, freshwater_total_litres, land_use_total_m2,
       pib_per_capita, taux_urbanisation, population, surface_agricole,
       category IN ('Meat', 'Dairy', 'Eggs', 'Fish & Seafood') AS is_animal,
       co2_total_kg IS NOT NULL AND quantite_1000t > 0 AS usable
FROM build_fact_footprint
JOIN resolved_countries country USING (area)
JOIN matched_products USING (item)
LEFT JOIN build_dim_socio USING (area, year)
