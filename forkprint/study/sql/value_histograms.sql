-- uses: footprint_measures, history_cells
WITH cells AS (
    SELECT 'co2' AS series, 80 AS bins, value FROM footprint_measures WHERE measure = 'co2_total_kg'
    UNION ALL SELECT 'log_co2', 80, value FROM footprint_measures WHERE measure = 'log_co2'
    UNION ALL SELECT 'history_value', 50, value FROM history_cells
), ranges AS (
    SELECT series, bins, min(value) AS low, max(value) AS high FROM cells GROUP BY ALL
), binned AS (
    SELECT series, least(coalesce(floor(bins * (value - low) / nullif(high - low, 0)), 0), bins - 1) AS bin, value
    FROM cells JOIN ranges USING (series, bins)
)
SELECT series, bin, low + bin * (high - low) / bins AS lower_edge, count(value) AS n_values
FROM (SELECT *, unnest(range(bins))::INT AS bin FROM ranges) LEFT JOIN binned USING (series, bin)
GROUP BY ALL
