-- uses: production_by_item, build_fact_footprint
SELECT iso3, year, category, count(*) AS n_items, sum(items.quantite_1000t) AS quantite_1000t,
       sum(items.quantite_1000t * 1e6 * co2_total_per_kg) AS base_co2_kg,
       sum(items.quantite_1000t * 1.5 * 1e6 * co2_total_per_kg) AS scenario_co2_kg,
       max_known_quantity, count(*) FILTER (items.quantite_1000t * 1.5 > max_known_quantity) AS n_extrapolated
FROM production_by_item items,
     (SELECT max(quantite_1000t) AS max_known_quantity FROM build_fact_footprint WHERE co2_total_kg IS NOT NULL)
GROUP BY ALL
