-- uses: build_fact_production, build_fact_factor
SELECT area, year, item, quantite_1000t, quantite_1000t * 1e6 AS quantite_kg,
       quantite_kg * co2_total_per_kg AS co2_total_kg,
       quantite_kg * freshwater_per_kg AS freshwater_total_litres,
       quantite_kg * land_use_per_kg AS land_use_total_m2
FROM build_fact_production LEFT JOIN build_fact_factor USING (item)
WHERE element = 'Food'
