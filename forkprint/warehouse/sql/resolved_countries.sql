-- The reported areas that resolve to a country code. The id is left out: any unique number will do.
WITH areas AS (
    SELECT DISTINCT area, strip_accents(trim(lower(area), ' ')) AS folded FROM balance_long WHERE area IS NOT NULL
), names AS (
    SELECT iso3, strip_accents(trim(lower(unnest([short_name, official_name])), ' ')) AS folded FROM country_registry
), options AS (
    SELECT area, iso3, 'override' AS method, 1 AS rule, 0 AS position FROM areas JOIN area_overrides USING (area)
    UNION ALL
    SELECT area, iso3, 'exact', 2, 0 FROM areas JOIN names USING (folded) WHERE folded <> ''
    UNION ALL
    SELECT area, iso3, 'partial', 3, strpos(names.folded, areas.folded)
    FROM areas JOIN names ON contains(names.folded, areas.folded)
    WHERE areas.folded <> ''
), chosen AS (
    SELECT * FROM options QUALIFY row_number() OVER (PARTITION BY area ORDER BY rule, position, iso3) = 1
)
SELECT area, iso3, iso2, region, method
FROM chosen LEFT JOIN country_registry USING (iso3)
WHERE iso3 IS NOT NULL
