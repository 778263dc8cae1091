-- uses: release_upsert, build_fact_factor
SELECT year, count(*) FILTER (action = 'inserted') AS n_inserted, count(*) FILTER (action = 'updated') AS n_updated,
       sum(previous_1000t * 1e6 * co2_total_per_kg) FILTER (element = 'Food') AS co2_before_kg
FROM release_upsert LEFT JOIN build_fact_factor USING (item)
GROUP BY year
HAVING n_inserted + n_updated > 0
