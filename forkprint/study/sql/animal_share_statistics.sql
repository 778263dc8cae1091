-- uses: footprint_star_view
-- The animal share by GDP quartile and its Kruskal-Wallis H, without the p-value that SQL cannot state.
WITH items AS (
    SELECT * FROM footprint_star_view WHERE usable AND pib_per_capita IS NOT NULL
), observations AS (
    SELECT 1 + len(list_filter(edges[:3], lambda edge: pib_per_capita > edge)) AS quartile, edges,
           100 * sum(if(is_animal, co2_total_kg, 0)) / (sum(co2_total_kg) + 1e-10) AS value
    FROM items, (SELECT quantile_cont(pib_per_capita, [0.25, 0.5, 0.75, 1]) AS edges FROM items)
    GROUP BY iso3, year, pib_per_capita, edges
), ranked AS (
    SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY round(value, 6)) AS ties,
           rank() OVER (ORDER BY round(value, 6)) + (ties - 1) / 2 AS place
    FROM observations
)
SELECT quartile::INT AS quartile, edges[ranked.quartile] AS upper_edge, count(*) AS n_obs,
       median(value) AS median_pct_animal,
       if(count(*) OVER () > 1, (12 * sum(sum(place) ^ 2 / count(*)) OVER () / (n * (n + 1)) - 3 * (n + 1))
           / nullif(1 - sum(sum(ties ^ 2 - 1)) OVER () / (n ^ 3 - n), 0), NULL) AS kruskal_h
FROM ranked
GROUP BY ranked.quartile, edges, n
