-- uses: analysis_panel
-- F and the tie-corrected H by their textbook formulas, without the p-values that SQL cannot state.
WITH ranked AS (
    SELECT region, co2_per_capita AS value, count(*) OVER (PARTITION BY value) AS ties,
           rank() OVER (ORDER BY value) + (ties - 1) / 2 AS place, avg(value) OVER () AS grand_mean
    FROM analysis_panel
), regions AS (
    SELECT count(*) AS size, size * avg(value - grand_mean) ^ 2 AS outer_squares,
           size * var_pop(value) AS inner_squares,
           sum(place) ^ 2 / size AS rank_squares, sum(ties ^ 2 - 1) AS tie_term
    FROM ranked GROUP BY region
), tests AS (
    SELECT coalesce(sum(size), 0)::BIGINT AS n, count(*) AS k,
           sum(outer_squares) * (n - k) / nullif(sum(inner_squares) * (k - 1), 0) AS anova,
           if(k > 1, (12 * sum(rank_squares) / (n * (n + 1)) - 3 * (n + 1))
               / nullif(1 - sum(tie_term) / (n ^ 3 - n), 0), NULL) AS kruskal
    FROM regions
)
SELECT unnest(['anova', 'kruskal']) AS test_name, n AS n_rows, k AS n_groups, unnest([anova, kruskal]) AS statistic
FROM tests
