-- uses: meat_footprint
SELECT row_number() OVER (ORDER BY round(total_meat_kg_per_cap, 6) DESC, iso3)::INT AS meat_rank,
       iso3, entity, year, total_meat_kg_per_cap, total_meat_co2_per_cap
FROM meat_footprint, (SELECT list(DISTINCT year ORDER BY year DESC) AS years FROM meat_footprint)
WHERE year = if(list_contains(years, 2015), 2015, coalesce(years[5], years[1])) AND total_meat_kg_per_cap IS NOT NULL
QUALIFY meat_rank <= 10
