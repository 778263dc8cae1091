-- uses: footprint_star_view
WITH codes AS (
    SELECT iso3, region, year, population AS people, sum(co2_total_kg) AS co2 FROM footprint_star_view GROUP BY ALL
), scoped AS (
    SELECT 'country' AS scope, iso3 AS scope_name, * FROM codes
    UNION ALL SELECT 'region', region, * FROM codes WHERE region IS NOT NULL
    UNION ALL SELECT 'world', 'World', * FROM codes
)
SELECT scope, scope_name, year AS ref_year, sum(co2) AS co2_total, sum(people)::BIGINT AS population,
       CASE WHEN population > 0 THEN co2_total / population / 365 END AS co2_person_day
FROM scoped
GROUP BY scope, scope_name, year
QUALIFY year = max(year) OVER (PARTITION BY scope, scope_name)
