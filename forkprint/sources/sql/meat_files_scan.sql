-- The meat files cell by cell, matched to their own headers.
WITH files AS (
    SELECT DISTINCT download_id, fetched_at, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM downloads WHERE kind = 'meat'
), lines AS (
    SELECT download_id, fetched_at, generate_subscripts(lines, 1) AS line,
           regexp_extract_all(unnest(lines) || ',', '((?:"[^"]*"|[^",])*),', 1) AS cells
    FROM files
), cells AS (
    SELECT download_id, fetched_at, line, generate_subscripts(cells, 1) AS place,
           replace(regexp_replace(unnest(cells), '^"(.*)"$', '\1', 's'), '""', '"') AS cell
    FROM lines
), wanted(role, preference, word) AS (
    VALUES ('entity', 1, 'entity'), ('entity', 2, 'entityname'), ('entity', 3, 'country'), ('year', 1, 'year'),
           ('iso3', 1, 'code'), ('iso3', 2, 'entitycode'), ('iso3', 3, 'iso_code'), ('iso3', 4, 'iso3'),
           ('beef', 1, 'beef'), ('beef', 2, 'bovine'), ('pork', 1, 'pig'), ('pork', 2, 'pork'),
           ('poultry', 1, 'poultry'), ('sheep', 1, 'sheep'), ('sheep', 2, 'mutton'), ('sheep', 3, 'goat'),
           ('unsplit', 1, 'total'), ('unsplit', 2, 'meat'), ('unsplit', 3, 'consumption')
), roles AS (
    SELECT download_id, role, place
    FROM cells
    JOIN wanted ON if(role IN ('entity', 'iso3', 'year'), lower(cell) = word, contains(lower(cell), word))
    WHERE line = 1
    QUALIFY row_number() OVER (PARTITION BY download_id, role ORDER BY preference, place) = 1
), layouts AS (
    SELECT download_id, count_if(role IN ('beef', 'pork', 'poultry', 'sheep')) AS n_types
    FROM roles GROUP BY ALL HAVING count_if(role IN ('entity', 'iso3', 'year')) = 3
), records AS (
    SELECT download_id, fetched_at, line, n_types, map(list(role), list(nullif(cell, ''))) AS record
    FROM cells JOIN roles USING (download_id, place) JOIN layouts USING (download_id)
    WHERE line > 1
    GROUP BY ALL
)
SELECT record['iso3'] AS iso3, try_cast(try_cast(record['year'] AS DOUBLE) AS INT) AS year, record['entity'] AS entity,
       try_cast(record['beef'] AS DOUBLE) AS beef_kg_per_cap,
       try_cast(record['pork'] AS DOUBLE) AS pork_kg_per_cap,
       try_cast(record['poultry'] AS DOUBLE) AS poultry_kg_per_cap,
       try_cast(record['sheep'] AS DOUBLE) AS sheep_kg_per_cap,
       if(n_types < 2, try_cast(record['unsplit'] AS DOUBLE), NULL) AS unsplit_kg_per_cap
FROM records
WHERE iso3 IS NOT NULL AND year = try_cast(record['year'] AS DOUBLE)
QUALIFY row_number() OVER (PARTITION BY iso3, year ORDER BY fetched_at DESC, download_id DESC, line DESC) = 1
