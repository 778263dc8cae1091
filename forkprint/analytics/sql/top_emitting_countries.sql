-- uses: footprint_star_view
SELECT list_name, row_number() OVER (PARTITION BY list_name ORDER BY sum(co2_total_kg) DESC, area)::INT AS list_rank,
       area, iso3, region, sum(co2_total_kg) / 1e9 AS co2_mt
FROM (
    SELECT 'all_years' AS list_name, 20 AS size, * FROM footprint_star_view WHERE usable AND region IS NOT NULL
    UNION ALL
    SELECT 'year_2020', 10, * FROM footprint_star_view WHERE year = 2020 AND co2_total_kg IS NOT NULL
)
GROUP BY list_name, size, area, iso3, region
QUALIFY list_rank <= size
