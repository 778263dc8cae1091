-- uses: country_list_scan
WITH areas AS (
    SELECT area, min(iso3) AS listed_iso3
    FROM (SELECT DISTINCT area FROM balance_long WHERE area IS NOT NULL)
    LEFT JOIN country_list_scan
        ON strip_accents(trim(lower(area), ' ')) = strip_accents(trim(lower(listed_name), ' '))
    GROUP BY area
), coded AS (
    SELECT areas.area, if(listed.area IS NULL, listed_iso3, listed.iso3) AS iso3,
           CASE WHEN listed.iso3 IS NOT NULL THEN 'override' WHEN listed.area IS NOT NULL THEN 'excluded'
                WHEN listed_iso3 IS NOT NULL THEN 'matched' ELSE 'unmatched' END AS status
    FROM areas LEFT JOIN area_overrides listed ON areas.area = listed.area
)
SELECT *, 100 * count(*) OVER (PARTITION BY status) / count(*) OVER () AS status_pct FROM coded
