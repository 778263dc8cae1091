-- uses: build_fact_footprint, resolved_countries, matched_products, build_fact_factor
SELECT iso3, year, item, category, sum(fact.quantite_1000t) AS quantite_1000t, co2_total_per_kg,
       row_number() OVER (PARTITION BY iso3, year ORDER BY round(sum(fact.quantite_1000t), 6) DESC, item)::INT
           AS quantity_rank
FROM build_fact_footprint fact
JOIN resolved_countries USING (area) JOIN matched_products USING (item) JOIN build_fact_factor USING (item)
WHERE co2_total_kg IS NOT NULL AND fact.quantite_1000t > 0
GROUP BY iso3, year, item, category, co2_total_per_kg
