-- uses: analysis_panel
-- The correlations of GDP and CO2 per head, without the p-values that SQL cannot state.
WITH pairs AS (
    SELECT 'pearson_log' AS method, ln(1 + pib_per_capita) AS x, ln(1 + co2_per_capita) AS y
    FROM analysis_panel WHERE pib_per_capita > -1
    UNION ALL
    SELECT 'spearman',
           rank() OVER (ORDER BY pib_per_capita) + (count(*) OVER (PARTITION BY pib_per_capita) - 1) / 2,
           rank() OVER (ORDER BY co2_per_capita) + (count(*) OVER (PARTITION BY co2_per_capita) - 1) / 2
    FROM analysis_panel
)
SELECT method, count(x) AS n_rows, if(n_rows >= 3, nullif(corr(x, y), 'NaN'), NULL) AS r
FROM unnest(['pearson_log', 'spearman']) methods(method) LEFT JOIN pairs USING (method)
GROUP BY method
