-- The most similar factor line of each item. After each letter of the item, ends[k] is the earliest
-- place in the factor name at which a common subsequence of k letters can end.
WITH RECURSIVE items AS (
    SELECT DISTINCT item, array_to_string(list_sort(regexp_extract_all(item, '[^ \t\n\r\f\v]+')), ' ') AS a
    FROM balance_long
), names AS (
    SELECT line_id, array_to_string(list_sort(regexp_extract_all(food_product, '[^ \t\n\r\f\v]+')), ' ') AS b
    FROM product_factors
), walk AS (
    SELECT item, line_id, a, b, 0 AS done, []::BIGINT[] AS ends FROM items, names WHERE a <> '' AND b <> ''
    UNION ALL
    SELECT item, line_id, a, b, done + 1, list_filter(
        list_transform(list_prepend(0, ends), lambda after, k:
            least(ends[k], after + nullif(strpos(b[after + 1:], a[done + 1]), 0))),
        lambda place: place IS NOT NULL)
    FROM walk WHERE done < length(a)
)
SELECT item, line_id, 200 * len(ends) / (length(a) + length(b)) AS score
FROM walk
WHERE done = length(a) AND score >= 55
QUALIFY row_number() OVER (PARTITION BY item ORDER BY score DESC, line_id) = 1
