-- uses: footprint_star_view
-- Meat per head by urbanisation quartile with H and rho, without the p-value that SQL cannot state.
WITH observations AS (
    SELECT taux_urbanisation AS urban, sum(quantite_1000t) * 1e6 / population AS value
    FROM footprint_star_view
    WHERE usable AND regexp_matches(lower(category), 'meat|viand|animal')
      AND region IS NOT NULL AND taux_urbanisation IS NOT NULL AND population > 0
    GROUP BY area, year, taux_urbanisation, population
), ranked AS (
    SELECT *, 1 + len(list_filter(edges[:3], lambda edge: urban > edge)) AS quartile, count(*) OVER () AS n,
           count(*) OVER (PARTITION BY value) AS ties, rank() OVER (ORDER BY value) + (ties - 1) / 2 AS place,
           rank() OVER (ORDER BY urban) + (count(*) OVER (PARTITION BY urban) - 1) / 2 AS urban_place
    FROM observations, (SELECT quantile_cont(urban, [0.25, 0.5, 0.75, 1]) AS edges FROM observations)
)
SELECT quartile::INT AS quartile, edges[ranked.quartile] AS upper_edge, count(*) AS n_obs,
       median(value) AS median_meat_kg,
       if(count(*) OVER () > 1, (12 * sum(sum(place) ^ 2 / count(*)) OVER () / (n * (n + 1)) - 3 * (n + 1))
           / nullif(1 - sum(sum(ties ^ 2 - 1)) OVER () / (n ^ 3 - n), 0), NULL) AS kruskal_h,
       (SELECT nullif(corr(place, urban_place), 'NaN') FROM ranked) AS rho
FROM ranked
GROUP BY ranked.quartile, edges, n
