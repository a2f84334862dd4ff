-- Keys of the history equal after removing blanks, mapping full-width forms to ASCII and
-- upper-casing, reported where a group holds two or more distinct stored keys.
WITH forms AS (
    SELECT '[' || chr(32) || chr(9) || chr(160) || chr(8203) || ']' AS blanks,
           array_to_string(list_transform(range(94), lambda i: chr(CAST(65281 + i AS INTEGER))), '') AS full_width,
           array_to_string(list_transform(range(94), lambda i: chr(CAST(33 + i AS INTEGER))), '') AS ascii_forms
),
keyed AS (
    SELECT 'customer' AS "column", customer AS raw FROM view_history WHERE customer IS NOT NULL
    UNION ALL
    SELECT 'product' AS "column", product AS raw FROM view_history WHERE product IS NOT NULL
),
normalised AS (
    SELECT "column", raw,
           upper(translate(regexp_replace(raw, blanks, '', 'g'), full_width, ascii_forms)) AS key
    FROM keyed, forms
)
SELECT "column", key, count(DISTINCT raw) AS variants, count(*) AS rows
FROM normalised
GROUP BY "column", key
HAVING count(DISTINCT raw) >= 2
