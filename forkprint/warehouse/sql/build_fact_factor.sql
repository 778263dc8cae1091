-- uses: best_factor_lines
SELECT item, food_product AS factor_name,
       nullif(land_use_change, 'NaN') AS co2_land_use_per_kg,
       nullif(animal_feed, 'NaN') AS co2_animal_feed_per_kg,
       nullif(farm, 'NaN') AS co2_farm_per_kg,
       nullif(processing, 'NaN') AS co2_processing_per_kg,
       nullif(transport, 'NaN') AS co2_transport_per_kg,
       nullif(packging, 'NaN') AS co2_packaging_per_kg,
       nullif(retail, 'NaN') AS co2_retail_per_kg,
       nullif(total_emissions, 'NaN') AS co2_total_per_kg,
       nullif(freshwater_withdrawals_per_kilogram, 'NaN') AS freshwater_per_kg,
       nullif(scarcity_weighted_water_use_per_kilogram, 'NaN') AS scarcity_water_per_kg,
       nullif(land_use_per_kilogram, 'NaN') AS land_use_per_kg,
       nullif(eutrophying_emissions_per_kilogram, 'NaN') AS eutrophying_per_kg
FROM best_factor_lines JOIN product_factors USING (line_id)
