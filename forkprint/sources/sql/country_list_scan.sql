-- uses: page_records
SELECT record ->> 'id' AS iso3, trim(record ->> 'iso2Code', ' ') AS iso2, record ->> 'name' AS listed_name,
       record ->> '$.region.value' AS region_wb
FROM page_records
WHERE kind = 'countries' AND iso3 <> ''
QUALIFY row_number() OVER (PARTITION BY iso3 ORDER BY fetched_at DESC, download_id DESC, position DESC) = 1
    AND region_wb IS DISTINCT FROM 'Aggregates'
