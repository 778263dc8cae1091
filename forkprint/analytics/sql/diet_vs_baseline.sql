-- uses: diet_footprint, footprint_baselines, resolved_countries
WITH choices AS (
    SELECT DISTINCT menu_id, if(compare_scope IN ('region', 'country'), compare_scope, 'world') AS scope,
           CASE compare_scope WHEN 'region' THEN compare_name WHEN 'country' THEN iso3 ELSE 'World' END AS wanted
    FROM diet_menus LEFT JOIN resolved_countries ON area = compare_name
)
SELECT menu_id, co2_daily, choices.scope, scope_name, ref_year, co2_person_day,
       CASE WHEN co2_person_day > 0 THEN 100 * co2_daily / co2_person_day END AS pct_of_baseline
FROM diet_footprint JOIN choices USING (menu_id)
LEFT JOIN footprint_baselines baseline ON baseline.scope = choices.scope AND scope_name = wanted
