-- uses: resolved_countries, matched_products
SELECT 'category' AS dimension, category AS label, count(item) AS n_members, count(factor_name) AS n_matched,
       count(diets.category) > 0 AS used_by_diets
FROM matched_products FULL JOIN (SELECT DISTINCT category FROM diet_foods) diets USING (category)
GROUP BY label
UNION ALL
SELECT 'region', coalesce(region, 'Non mappé') AS label, count(*), NULL, NULL FROM resolved_countries GROUP BY label
