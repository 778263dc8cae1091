-- uses: country_year_summary
SELECT area, year, iso3, region, co2_per_capita AS metric_value, co2_per_capita IS NOT NULL AS on_map, pct_animal,
       coalesce(if(round(co2_total) < 0, '-', '') || CASE
           WHEN kg >= 1e12 THEN printf('%.2f Gt', round(kg / 1e10) / 100)
           WHEN kg >= 1e9 THEN printf('%.2f Mt', round(kg / 1e7) / 100)
           WHEN kg >= 1e6 THEN printf('%.2f kt', round(kg / 1e4) / 100)
           ELSE format('{:,} t', round(kg / 1e3)::BIGINT)
       END, 'N/A') AS co2_label
FROM (SELECT *, abs(round(co2_total)) AS kg FROM country_year_summary)
QUALIFY year = max(year) OVER ()
