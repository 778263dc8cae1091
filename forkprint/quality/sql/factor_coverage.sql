-- uses: footprint_star_view
SELECT category, decade, sum(fact.quantite_1000t) AS quantite_1000t,
       100 * count(co2_total_kg) / count(*) AS rated_rows_pct,
       100 * sum(if(usable, fact.quantite_1000t, 0)) / sum(fact.quantite_1000t) AS rated_quantity_pct
FROM footprint_star_view fact
WHERE fact.quantite_1000t > 0
GROUP BY category, decade
