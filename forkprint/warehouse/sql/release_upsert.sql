-- uses: build_fact_production, resolved_countries, recent_cells
WITH released AS (
    SELECT area, item, element, year, value
    FROM recent_cells
    WHERE element IN ('Food', 'Feed') AND item IS NOT NULL AND area IN (SELECT area FROM resolved_countries)
    QUALIFY row_number() OVER (PARTITION BY area, item, element, year ORDER BY line_id) = 1
)
SELECT area, item, element, year, coalesce(value, fact.quantite_1000t) AS quantite_1000t,
       fact.quantite_1000t AS previous_1000t,
       CASE WHEN line_id IS NULL THEN 'inserted' WHEN value <> previous_1000t THEN 'updated' ELSE 'unchanged' END
           AS action
FROM build_fact_production fact FULL JOIN released USING (area, item, element, year)
