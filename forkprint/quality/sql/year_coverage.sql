SELECT year::INT AS year, (year // 10 * 10)::INT AS decade, decade || 's' AS period,
       count(DISTINCT line_id) AS n_lines, count(DISTINCT line_id) FILTER (NOT isnan(value)) AS n_values,
       count(DISTINCT area) AS n_areas, count(DISTINCT item) AS n_items
FROM generate_series(1961, 2023) calendar(year) LEFT JOIN balance_long USING (year)
GROUP BY calendar.year
