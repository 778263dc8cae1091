-- uses: best_factor_lines
-- The reported items with category and factor name. The id is left out: any unique number will do.
SELECT item, coalesce(category, 'Other') AS category, sub_category, food_product AS factor_name,
       floor(best.score)::INT AS score,
       CASE WHEN best.score >= 80 THEN 'high' WHEN best.score >= 55 THEN 'medium' END AS match_quality
FROM (SELECT DISTINCT item FROM balance_long WHERE item IS NOT NULL)
LEFT JOIN best_factor_lines best USING (item)
LEFT JOIN product_factors USING (line_id)
LEFT JOIN category_rules ON contains(lower(item), keyword)
QUALIFY row_number() OVER (PARTITION BY item ORDER BY rule_no) = 1
