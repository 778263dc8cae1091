-- uses: build_fact_footprint, resolved_countries, build_fact_factor
SELECT iso3, year,
       sum(quantite_kg * co2_land_use_per_kg) AS co2_land_use_kg,
       sum(quantite_kg * co2_animal_feed_per_kg) AS co2_animal_feed_kg,
       sum(quantite_kg * co2_farm_per_kg) AS co2_farm_kg,
       sum(quantite_kg * co2_processing_per_kg) AS co2_processing_kg,
       sum(quantite_kg * co2_transport_per_kg) AS co2_transport_kg,
       sum(quantite_kg * co2_packaging_per_kg) AS co2_packaging_kg,
       sum(quantite_kg * co2_retail_per_kg) AS co2_retail_kg,
       sum(quantite_kg * co2_total_per_kg) AS co2_total_kg,
       sum(quantite_kg * scarcity_water_per_kg) AS scarcity_water_litres,
       sum(quantite_kg * eutrophying_per_kg) AS eutrophying_g
FROM build_fact_footprint JOIN resolved_countries USING (area) LEFT JOIN build_fact_factor USING (item)
GROUP BY iso3, year
