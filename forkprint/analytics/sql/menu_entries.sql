-- The last mention of each known food in each menu, with its daily CO2.
SELECT menu_id, diet_foods.food, category,
       CASE entry.frequency WHEN '1×/mois' THEN 1 / 30 WHEN '1×/semaine' THEN 1 / 7 WHEN '2-3×/semaine' THEN 2.5 / 7
                            WHEN '1×/jour' THEN 1 WHEN '2×/jour' THEN 2 ELSE 0 END AS servings,
       co2_per_kg * portion_g / 1000 * servings
           * CASE portion_size WHEN 'Petite' THEN 0.7 WHEN 'Grande' THEN 1.4 ELSE 1 END AS co2
FROM (SELECT menu_id, portion_size, unnest(foods) AS entry, generate_subscripts(foods, 1) AS position FROM diet_menus)
JOIN diet_foods ON diet_foods.food = entry.food
QUALIFY row_number() OVER (PARTITION BY menu_id, diet_foods.food ORDER BY position DESC) = 1
