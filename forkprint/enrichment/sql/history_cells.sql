-- The known cells of the old wide file.
SELECT line_id, area_code, area, item_code, item, element_code, element, unit, header[2:]::INT AS year, value
FROM (UNPIVOT balance_history ON COLUMNS('^y[0-9]{4}$') INTO NAME header VALUE value)
WHERE NOT isnan(value)
