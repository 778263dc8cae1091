-- uses: footprint_star_view
SELECT year, sum(co2_total_kg) AS co2_total_kg, sum(freshwater_total_litres) AS freshwater_total_litres,
       sum(land_use_total_m2) AS land_use_total_m2, count(DISTINCT area) AS n_areas
FROM footprint_star_view WHERE usable GROUP BY year
