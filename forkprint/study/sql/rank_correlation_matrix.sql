-- uses: footprint_star_view
WITH names(name) AS (
    SELECT unnest(['co2_total_kg', 'freshwater_total_litres', 'land_use_total_m2', 'quantite_1000t',
                   'pib_per_capita', 'taux_urbanisation', 'population', 'surface_agricole'])
), complete AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (SELECT co2_total_kg, freshwater_total_litres, land_use_total_m2, quantite_1000t, pib_per_capita,
                 taux_urbanisation, population::DOUBLE AS population, surface_agricole
          FROM footprint_star_view WHERE usable)
    WHERE COLUMNS(*) IS NOT NULL
), ranks AS (
    SELECT id, name,
           rank() OVER (PARTITION BY name ORDER BY value) + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS place
    FROM (UNPIVOT complete ON COLUMNS(* EXCLUDE (id)))
), pairs AS (
    SELECT a.name AS column_a, b.name AS column_b, nullif(corr(a.place, b.place), 'NaN') AS rho
    FROM ranks a JOIN ranks b USING (id) GROUP BY ALL
)
SELECT column_a, column_b, (SELECT count(*) FROM complete) AS n_rows, rho
FROM (SELECT * FROM names a(column_a), names b(column_b)) LEFT JOIN pairs USING (column_a, column_b)
