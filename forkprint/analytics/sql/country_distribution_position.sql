-- uses: country_year_summary
SELECT area, year, metric, value,
       quantile_cont(value, 0.25) OVER peers AS q1, median(value) OVER peers AS median_value,
       quantile_cont(value, 0.75) OVER peers AS q3, percent_rank() OVER (peers ORDER BY round(value, 6)) AS share_below
FROM (UNPIVOT country_year_summary ON co2_per_capita, pib_per_capita, taux_urbanisation, pct_animal
      INTO NAME metric VALUE value)
WINDOW peers AS (PARTITION BY year, metric)
