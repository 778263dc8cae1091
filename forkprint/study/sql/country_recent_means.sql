-- uses: analysis_panel
SELECT area, iso3, count(*) AS n_years, avg(co2_per_capita) AS mean_co2_per_capita
FROM analysis_panel WHERE year >= 2010 GROUP BY ALL
