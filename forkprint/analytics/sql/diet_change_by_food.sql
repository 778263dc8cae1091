-- uses: menu_entries
WITH latest AS (
    SELECT user_id, menu_kind, menu_id FROM diet_menus WHERE menu_kind IN ('reference', 'current')
    QUALIFY row_number() OVER (PARTITION BY user_id, menu_kind ORDER BY saved_at DESC, menu_id DESC) = 1
), weekly AS (
    SELECT user_id, food, sum(if(menu_kind = 'reference', 7 * co2, 0)) AS before_weekly,
           sum(if(menu_kind = 'current', 7 * co2, 0)) AS after_weekly,
           sum(before_weekly) OVER (PARTITION BY user_id) AS total_before,
           sum(after_weekly) OVER (PARTITION BY user_id) AS total_after
    FROM (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY user_id) = 2) JOIN menu_entries USING (menu_id)
    GROUP BY user_id, food
)
SELECT user_id, food, before_weekly, after_weekly,
       CASE WHEN total_before > 0 THEN round(100 * (total_after - total_before) / total_before, 6) ELSE 0 END
           AS user_delta_pct
FROM weekly
WHERE before_weekly > 0 OR after_weekly > 0
