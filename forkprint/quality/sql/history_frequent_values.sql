SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS value_rank,
       value, count(*) AS n_rows, count(*) OVER (PARTITION BY column_name) AS n_distinct
FROM (UNPIVOT balance_history ON area_abbreviation, area, item, element, unit, remark INTO NAME column_name VALUE value)
GROUP BY column_name, value
QUALIFY value_rank <= 5
