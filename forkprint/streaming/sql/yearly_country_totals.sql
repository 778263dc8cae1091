-- uses: build_fact_footprint
-- What the country footprint feed holds once every balance line has landed.
SELECT area, year, count(*) AS n_items, sum(quantite_1000t) AS quantite_total, sum(co2_total_kg) AS co2_total
FROM build_fact_footprint GROUP BY ALL
