-- uses: first_indicator_lines
WITH per_code AS (
    SELECT indicator, iso3, count(value) AS known, count(*) AS years
    FROM first_indicator_lines
    UNPIVOT INCLUDE NULLS (value FOR indicator IN (pib_per_capita, taux_urbanisation, population, surface_agricole))
    GROUP BY ALL
)
SELECT indicator, coalesce(sum(known), 0)::BIGINT AS n_values, 100 * sum(known) / sum(years) AS filled_pct,
       count(*) FILTER (known = years) AS n_complete, count(*) FILTER (known > 0 AND known < years) AS n_partial,
       count(*) FILTER (known = 0) AS n_empty
FROM unnest(['pib_per_capita', 'taux_urbanisation', 'population', 'surface_agricole']) names(indicator)
LEFT JOIN per_code USING (indicator)
GROUP BY indicator
