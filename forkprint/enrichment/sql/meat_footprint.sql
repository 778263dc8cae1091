WITH named AS (
    SELECT food_product, nullif(total_emissions, 'NaN') AS factor FROM product_factors
    QUALIFY row_number() OVER (PARTITION BY food_product ORDER BY line_id) = 1
), factors AS (
    SELECT max(factor) FILTER (food_product = 'Beef (beef herd)') AS beef,
           max(factor) FILTER (food_product = 'Pig Meat') AS pork,
           max(factor) FILTER (food_product = 'Poultry Meat') AS poultry,
           max(factor) FILTER (food_product = 'Lamb & Mutton') AS sheep
    FROM named
), supply AS (
    SELECT iso3, year, entity, nullif(COLUMNS('.*_kg_per_cap'), 'NaN') AS "\0" FROM meat_supply
    WHERE iso3 IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iso3, year ORDER BY line_id) = 1
)
SELECT iso3, year, entity, beef_kg_per_cap, pork_kg_per_cap, poultry_kg_per_cap, sheep_kg_per_cap,
       coalesce(list_sum([beef_kg_per_cap, pork_kg_per_cap, poultry_kg_per_cap, sheep_kg_per_cap]), unsplit_kg_per_cap)
           AS total_meat_kg_per_cap,
       beef_kg_per_cap * beef AS beef_co2_per_cap,
       pork_kg_per_cap * pork AS pork_co2_per_cap,
       poultry_kg_per_cap * poultry AS poultry_co2_per_cap,
       sheep_kg_per_cap * sheep AS sheep_co2_per_cap,
       if(coalesce(beef_kg_per_cap, pork_kg_per_cap, poultry_kg_per_cap, sheep_kg_per_cap) IS NULL,
          unsplit_kg_per_cap * list_avg([beef, pork, poultry, sheep]),
          list_sum([beef_co2_per_cap, pork_co2_per_cap, poultry_co2_per_cap, sheep_co2_per_cap]))
           AS total_meat_co2_per_cap
FROM supply, factors
