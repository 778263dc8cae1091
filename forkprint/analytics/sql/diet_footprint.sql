-- uses: menu_entries
SELECT menu_id, user_id, coalesce(sum(co2), 0) AS co2_daily, 7 * co2_daily AS co2_weekly, 365 * co2_daily AS co2_yearly,
       CASE WHEN co2_daily > 0 THEN least(100, greatest(0,
           100 * sum(if(category IN ('Meat', 'Dairy', 'Eggs', 'Fish & Seafood'), co2, 0)) / co2_daily)) ELSE 0 END
           AS pct_animal
FROM (SELECT DISTINCT menu_id, user_id FROM diet_menus) LEFT JOIN menu_entries USING (menu_id)
GROUP BY menu_id, user_id
