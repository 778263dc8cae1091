-- uses: history_cells
WITH size AS (
    SELECT count(*) AS n_rows, count(DISTINCT area) AS n_areas, count(DISTINCT item) AS n_items,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (line_id) FROM balance_history))
               AS n_duplicate_rows
    FROM balance_history
), spread AS (
    SELECT count(*) AS n_values, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           stddev_pop(value) AS std_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
           quantile_cont(value, 0.75) AS q3
    FROM history_cells
), outliers AS (
    SELECT count(*) AS n_outliers FROM history_cells, spread
    WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)
)
SELECT *, 100 * n_outliers / nullif(n_values, 0) AS outlier_pct FROM size, spread, outliers
