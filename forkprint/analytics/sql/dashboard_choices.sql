-- uses: footprint_star_view
SELECT *, row_number() OVER (PARTITION BY picker ORDER BY choice COLLATE en, encode(choice)) AS position
FROM (
    SELECT 'area' AS picker, area AS choice, iso3, region FROM footprint_star_view
    UNION SELECT 'region', region, NULL, region FROM footprint_star_view WHERE region IS NOT NULL
    UNION SELECT 'year', year::VARCHAR, NULL, NULL FROM footprint_star_view
)
