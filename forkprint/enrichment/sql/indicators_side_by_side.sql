-- uses: indicator_records_scan
SELECT iso3, year,
       max(value) FILTER (indicator = 'pib_per_capita') AS pib_per_capita,
       max(value) FILTER (indicator = 'taux_urbanisation') AS taux_urbanisation,
       max(value) FILTER (indicator = 'population') AS population,
       max(value) FILTER (indicator = 'surface_agricole') AS surface_agricole,
       max(fetched_at) AS last_fetched_at
FROM indicator_records_scan JOIN downloads USING (download_id)
GROUP BY ALL
