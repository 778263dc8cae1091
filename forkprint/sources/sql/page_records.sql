-- Every record of the JSON pages that can be used.
SELECT download_id, kind, fetched_at, unnest(records) AS record, generate_subscripts(records, 1) AS position
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[1][*]') END AS records FROM downloads)
