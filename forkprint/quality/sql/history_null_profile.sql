WITH filled AS (
    UNPIVOT (SELECT count(nullif(COLUMNS(*)::VARCHAR, 'nan')) FROM balance_history)
    ON COLUMNS(*) INTO NAME column_name VALUE n_filled
), headers AS (
    SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE balance_history)
)
SELECT column_name, n_rows - n_filled AS n_null, 100 * n_null / nullif(n_rows, 0) AS null_pct, n_filled = 0 AS all_null,
       row_number() OVER (ORDER BY n_filled, position)::INT AS null_rank
FROM filled JOIN headers USING (column_name), (SELECT count(*) AS n_rows FROM balance_history)
