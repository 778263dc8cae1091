-- uses: diet_footprint
-- What the menu feed holds once every menu has landed.
SELECT saved_day, count(*) AS n_menus, avg(co2_daily) AS mean_co2_daily, max(co2_daily) AS max_co2_daily
FROM diet_footprint JOIN (SELECT DISTINCT menu_id, saved_at::DATE AS saved_day FROM diet_menus) USING (menu_id)
GROUP BY saved_day
