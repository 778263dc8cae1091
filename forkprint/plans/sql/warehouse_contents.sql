-- uses: resolved_countries, matched_products, build_dim_socio, build_fact_footprint
-- What a rebuilt warehouse holds. Its size on storage is left out.
SELECT 'fait_production' AS table_name, count(*) AS n_rows, sum(quantite_1000t) AS quantity_sum
FROM build_fact_production
UNION ALL SELECT 'fait_impact_pays_annee', count(*), sum(quantite_1000t) FROM build_fact_footprint
UNION ALL SELECT 'fait_impact', count(*), NULL FROM build_fact_factor
UNION ALL SELECT 'dim_pays', count(*), NULL FROM resolved_countries
UNION ALL SELECT 'dim_produits', count(*), NULL FROM matched_products
UNION ALL SELECT 'dim_socio_economique', count(*), NULL FROM build_dim_socio
UNION ALL SELECT 'dim_temps', 63, NULL
