-- uses: history_cells, recent_cells
SELECT * FROM (
    SELECT *, 'FAO_historique' AS source FROM history_cells
    UNION ALL
    SELECT *, 'FBS_bulk' FROM recent_cells
    WHERE year >= 2014 AND area IN (SELECT area FROM balance_history)
      AND element_code IN (SELECT element_code FROM balance_history)
)
QUALIFY row_number() OVER (PARTITION BY area, item, element, year ORDER BY line_id) = 1
