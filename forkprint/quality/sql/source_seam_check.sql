-- uses: balance_consolidate
WITH checks AS (
    SELECT 'total_2013' AS check_name, 10 AS tolerance,
           (SELECT coalesce(sum(nullif(y2013, 'NaN')), 0) FROM balance_history WHERE element_code = code) AS old_value,
           (SELECT coalesce(sum(nullif(y2013, 'NaN')), 0) FROM balance_recent
            WHERE element_code = code AND area IN (SELECT area FROM balance_history)) AS new_value
    FROM (SELECT min(element_code) AS code FROM balance_history)
    UNION ALL
    SELECT 'rows_2013_2014', 20, count(*) FILTER (year = 2013), count(*) FILTER (year = 2014) FROM balance_consolidate
)
SELECT check_name, old_value, new_value,
       coalesce(100 * abs(new_value - old_value) / nullif(old_value, 0), 0) AS diff_pct, diff_pct < tolerance AS ok
FROM checks
