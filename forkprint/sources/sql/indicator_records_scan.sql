-- uses: page_records
SELECT CASE record ->> '$.indicator.id'
           WHEN 'NY.GDP.PCAP.CD' THEN 'pib_per_capita'
           WHEN 'SP.URB.TOTL.IN.ZS' THEN 'taux_urbanisation'
           WHEN 'SP.POP.TOTL' THEN 'population'
           WHEN 'AG.LND.AGRI.ZS' THEN 'surface_agricole'
       END AS indicator,
       record ->> 'countryiso3code' AS iso3,
       try_cast(regexp_extract(record ->> 'date', '^[0-9]{4}$') AS INT) AS year,
       try_cast(record ->> 'value' AS DOUBLE) AS value,
       download_id
FROM page_records
WHERE kind = 'indicator' AND indicator IS NOT NULL AND iso3 <> '' AND year BETWEEN 1961 AND 2023
QUALIFY row_number() OVER (
    PARTITION BY indicator, iso3, year ORDER BY fetched_at DESC, download_id DESC, position DESC) = 1
