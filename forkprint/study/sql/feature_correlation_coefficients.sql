-- uses: footprint_star_view
-- The rank correlations of the features with CO2, without the p-values that SQL cannot state.
WITH complete AS (
    SELECT * FROM (SELECT co2_total_kg, quantite_1000t, pib_per_capita, taux_urbanisation,
                          population::DOUBLE AS population, surface_agricole FROM footprint_star_view WHERE usable)
    WHERE COLUMNS(*) IS NOT NULL
), ranks AS (
    SELECT feature,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS x,
           rank() OVER (PARTITION BY feature ORDER BY co2_total_kg)
               + (count(*) OVER (PARTITION BY feature, co2_total_kg) - 1) / 2 AS y
    FROM (UNPIVOT complete ON COLUMNS(* EXCLUDE (co2_total_kg)) INTO NAME feature VALUE value)
)
SELECT feature, count(x) AS n_rows, if(n_rows >= 3, nullif(corr(x, y), 'NaN'), NULL) AS rho
FROM unnest(['quantite_1000t', 'pib_per_capita', 'taux_urbanisation', 'population', 'surface_agricole']) names(feature)
LEFT JOIN ranks USING (feature)
GROUP BY feature
