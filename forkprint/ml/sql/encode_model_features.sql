-- uses: footprint_star_view, model_rows
WITH learned AS (
    SELECT [avg(quantite_1000t), avg(pib_per_capita), avg(taux_urbanisation), avg(population), avg(surface_agricole)]
               AS means,
           list_transform([stddev_pop(quantite_1000t), stddev_pop(pib_per_capita), stddev_pop(taux_urbanisation),
                           stddev_pop(population), stddev_pop(surface_agricole)], lambda s: if(s = 0, 1, s)) AS spreads,
           list(DISTINCT category ORDER BY category) AS categories, list(DISTINCT region ORDER BY region) AS regions
    FROM footprint_star_view SEMI JOIN model_rows USING (area, year, item)
    HAVING count(*) > 0
)
SELECT area, year, item,
       (quantite_1000t - means[1]) / spreads[1] AS z_quantity, (pib_per_capita - means[2]) / spreads[2] AS z_gdp,
       (taux_urbanisation - means[3]) / spreads[3] AS z_urban, (population - means[4]) / spreads[4] AS z_population,
       (surface_agricole - means[5]) / spreads[5] AS z_farmland,
       list_transform(categories, lambda slot: if(slot = category, 1, 0)) AS category_hot,
       list_transform(regions, lambda slot: if(slot = region, 1, 0)) AS region_hot
FROM footprint_star_view, learned
WHERE usable AND pib_per_capita + taux_urbanisation + population + surface_agricole IS NOT NULL
