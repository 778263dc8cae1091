-- uses: resolved_countries
-- After each letter of the area, ends[k] is the earliest place in the registry name at which a
-- common subsequence of k letters can end.
WITH RECURSIVE areas AS (
    SELECT area, array_to_string(list_sort(regexp_extract_all(area, '[^ \t\n\r\f\v]+')), ' ') AS a
    FROM (SELECT area FROM balance_long
          EXCEPT SELECT area FROM area_overrides EXCEPT SELECT area FROM resolved_countries)
    WHERE area IS NOT NULL
), names AS (
    SELECT iso3, array_to_string(list_sort(regexp_extract_all(short_name, '[^ \t\n\r\f\v]+')), ' ') AS b
    FROM country_registry
), walk AS (
    SELECT area, iso3, a, b, 0 AS done, []::BIGINT[] AS ends FROM areas, names WHERE a <> '' AND b <> ''
    UNION ALL
    SELECT area, iso3, a, b, done + 1, list_filter(
        list_transform(list_prepend(0, ends), lambda after, k:
            least(ends[k], after + nullif(strpos(b[after + 1:], a[done + 1]), 0))),
        lambda place: place IS NOT NULL)
    FROM walk WHERE done < length(a)
), best AS (
    SELECT area, iso3, 200 * len(ends) / (length(a) + length(b)) AS similarity
    FROM walk
    WHERE done = length(a) AND similarity >= 80
    QUALIFY row_number() OVER (PARTITION BY area ORDER BY similarity DESC, iso3) = 1
)
SELECT area, iso3, short_name, floor(similarity)::INT AS score
FROM areas LEFT JOIN best USING (area) LEFT JOIN country_registry USING (iso3)
