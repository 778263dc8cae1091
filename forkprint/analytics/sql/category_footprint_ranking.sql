-- uses: footprint_star_view
SELECT category, count(*) AS n_obs, sum(co2_total_kg) AS co2_total, median(co2_total_kg) AS co2_median,
       row_number() OVER (ORDER BY co2_total DESC, category)::INT AS total_rank,
       row_number() OVER (ORDER BY co2_median DESC, category)::INT AS median_rank
FROM footprint_star_view WHERE usable GROUP BY category
