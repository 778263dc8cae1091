-- uses: footprint_star_view
-- The known values of the five described measures, one per row.
UNPIVOT (
    SELECT quantite_1000t, co2_total_kg, freshwater_total_litres, land_use_total_m2,
           ln(if(co2_total_kg > -1, 1 + co2_total_kg, NULL)) AS log_co2
    FROM footprint_star_view WHERE usable
) ON COLUMNS(*) INTO NAME measure VALUE value
