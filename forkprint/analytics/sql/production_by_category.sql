-- uses: build_fact_footprint, resolved_countries, matched_products
SELECT iso3, year, category, sum(quantite_1000t) AS quantite_1000t, count(DISTINCT item) AS n_items
FROM build_fact_footprint JOIN resolved_countries USING (area) JOIN matched_products USING (item)
GROUP BY ALL
