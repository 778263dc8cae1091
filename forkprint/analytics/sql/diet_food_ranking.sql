-- uses: menu_entries
SELECT food, category, co2_per_kg, row_number() OVER (ORDER BY co2_per_kg DESC, food)::INT AS factor_rank,
       count(*) FILTER (servings > 0) AS n_menus, coalesce(sum(7 * co2), 0) AS co2_weekly
FROM diet_foods LEFT JOIN menu_entries USING (food, category)
GROUP BY food, category, co2_per_kg
