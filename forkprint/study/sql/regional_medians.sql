-- uses: analysis_panel
SELECT region, count(*) AS n_rows, quantile_cont(co2_per_capita, 0.25) AS q1, median(co2_per_capita) AS median_value,
       quantile_cont(co2_per_capita, 0.75) AS q3,
       row_number() OVER (ORDER BY median_value DESC, region)::INT AS region_rank
FROM analysis_panel WHERE year >= 2000 GROUP BY region
