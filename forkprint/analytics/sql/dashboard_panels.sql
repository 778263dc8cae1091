-- uses: country_year_summary, country_timeline, production_by_category, production_by_item, resolved_countries
SELECT panel, iso3, year, subject, region, co2_total, co2_per_capita, pib_per_capita, taux_urbanisation, pct_animal,
       quantite_1000t, co2_total_per_kg
FROM (
    SELECT 'card' AS panel, area AS subject, * EXCLUDE (region) FROM country_year_summary
    UNION ALL BY NAME SELECT 'timeline' AS panel, iso3 AS subject, * FROM country_timeline
    UNION ALL BY NAME SELECT 'category' AS panel, category AS subject, * FROM production_by_category
    UNION ALL BY NAME SELECT 'item' AS panel, item AS subject, * FROM production_by_item
) JOIN (SELECT DISTINCT iso3, region FROM resolved_countries) USING (iso3)
