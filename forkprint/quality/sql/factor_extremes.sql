-- uses: best_factor_lines
SELECT side, row_number() OVER (PARTITION BY side ORDER BY sign * total_emissions, line_id)::INT AS side_rank,
       line_id, food_product, total_emissions,
       (SELECT count(*) FROM best_factor_lines best WHERE best.line_id = product_factors.line_id) AS n_items
FROM product_factors, (VALUES ('highest', -1), ('lowest', 1)) sides(side, sign)
WHERE NOT isnan(total_emissions)
QUALIFY side_rank <= 5
