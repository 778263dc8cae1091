SELECT row_number() OVER (ORDER BY round(sum(value), 6) DESC, area)::INT AS area_rank, area, sum(value) AS total_1000t
FROM balance_long
WHERE year = 2020 AND element = 'Food' AND item ILIKE '%wheat%' AND area IS NOT NULL AND NOT isnan(value)
GROUP BY area
QUALIFY area_rank <= 5
