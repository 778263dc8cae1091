-- uses: build_fact_production, resolved_countries, build_dim_socio
WITH meats(meat, pattern) AS (
    VALUES ('beef', 'bovine|beef and veal|meat, cattle'),
           ('pork', 'pigmeat|pig meat|meat, pig|pork'),
           ('poultry', 'poultry meat|meat, poultry|meat of poultry'),
           ('sheep', 'mutton (&|and) goat meat|sheep meat|meat, sheep|sheep & goat meat|(^|[^b])ovine meat')
)
SELECT area, year, country.iso3,
       sum(quantite_1000t) FILTER (meat = 'beef') * 1e6 / nullif(population, 0) AS beef_kg_per_cap,
       sum(quantite_1000t) FILTER (meat = 'pork') * 1e6 / nullif(population, 0) AS pork_kg_per_cap,
       sum(quantite_1000t) FILTER (meat = 'poultry') * 1e6 / nullif(population, 0) AS poultry_kg_per_cap,
       sum(quantite_1000t) FILTER (meat = 'sheep') * 1e6 / nullif(population, 0) AS sheep_kg_per_cap
FROM build_fact_production
JOIN meats ON regexp_matches(lower(item), pattern)
JOIN resolved_countries country USING (area)
LEFT JOIN build_dim_socio USING (area, year)
WHERE element = 'Food'
GROUP BY area, year, country.iso3, population
