-- uses: footprint_measures
SELECT measure, count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median_value,
       quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM unnest(['quantite_1000t', 'co2_total_kg', 'freshwater_total_litres', 'land_use_total_m2', 'log_co2'])
    names(measure)
LEFT JOIN footprint_measures USING (measure)
GROUP BY measure
