-- uses: history_cells
SELECT row_number() OVER (ORDER BY value DESC, line_id)::INT AS peak_rank,
       line_id, area, item, element, value AS peak_value, year AS peak_year
FROM (SELECT * FROM history_cells QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY value DESC, year) = 1)
QUALIFY peak_rank <= 10
