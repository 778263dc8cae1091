-- uses: build_fact_production, resolved_countries
SELECT DISTINCT line_id, area, item, element, year,
       CASE WHEN element IS NULL OR element NOT IN ('Food', 'Feed') THEN 'element'
            WHEN value IS NULL OR isnan(value) THEN 'value'
            WHEN iso3 IS NULL THEN 'area'
            WHEN item IS NULL THEN 'item'
            WHEN year IS NULL OR year NOT BETWEEN 1961 AND 2023 THEN 'year'
            ELSE 'repeated_key' END AS reason
FROM balance_long LEFT JOIN resolved_countries USING (area)
WHERE line_id NOT IN (SELECT line_id FROM build_fact_production)
