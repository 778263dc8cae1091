SELECT min(line_id) AS first_line_id, area, item, element, year, count(*) AS n_rows,
       count(DISTINCT line_id) AS n_lines, count(DISTINCT item_code) AS n_item_codes,
       count(DISTINCT source) AS n_sources,
       min(nullif(value, 'NaN')) AS min_value, max(nullif(value, 'NaN')) AS max_value
FROM balance_long
GROUP BY area, item, element, year
HAVING count(*) > 1
