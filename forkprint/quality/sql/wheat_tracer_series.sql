-- uses: balance_consolidate
WITH totals AS (
    SELECT year, sum(value) AS total_1000t, count(*) AS n_rows
    FROM balance_consolidate WHERE item ILIKE '%wheat%' GROUP BY year
)
SELECT totals.*,
       round(100 * (totals.total_1000t - earlier.total_1000t) / nullif(earlier.total_1000t, 0), 6) AS change_pct
FROM totals LEFT JOIN totals earlier ON earlier.year = totals.year - 1
