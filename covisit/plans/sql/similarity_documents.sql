-- The model as JSON documents, numbers written as Java writes doubles (5.0E-4).
WITH views AS (
    SELECT DISTINCT customer, product
    FROM view_history
    WHERE customer IS NOT NULL AND product IS NOT NULL
),
norms AS (
    SELECT product, count(*) AS n FROM views GROUP BY product
),
pair_counts AS (
    SELECT a.product AS p1, b.product AS p2, count(*) AS co
    FROM views a JOIN views b ON a.customer = b.customer AND a.product < b.product
    GROUP BY a.product, b.product
),
model AS (
    SELECT p1, p2, sqrt((co * co)::DOUBLE / (n1.n * n2.n)::DOUBLE) AS value
    FROM pair_counts
    JOIN norms n1 ON n1.product = p1
    JOIN norms n2 ON n2.product = p2
)
SELECT '{"p1":' || CAST(to_json(p1) AS VARCHAR) || ',"p2":' || CAST(to_json(p2) AS VARCHAR)
       || ',"value":' || CASE
           WHEN value = 0 THEN '0.0'
           WHEN value >= 0.001 THEN
               CASE WHEN strpos(CAST(value AS VARCHAR), '.') > 0 THEN CAST(value AS VARCHAR)
                    ELSE CAST(value AS VARCHAR) || '.0' END
           WHEN strpos(CAST(value AS VARCHAR), 'e') > 0 THEN
               CASE WHEN strpos(split_part(CAST(value AS VARCHAR), 'e', 1), '.') > 0
                    THEN split_part(CAST(value AS VARCHAR), 'e', 1)
                    ELSE split_part(CAST(value AS VARCHAR), 'e', 1) || '.0' END
               || 'E' || CAST(CAST(split_part(CAST(value AS VARCHAR), 'e', 2) AS INTEGER) AS VARCHAR)
           ELSE
               substr(ltrim(substr(CAST(value AS VARCHAR), 3), '0'), 1, 1) || '.'
               || coalesce(nullif(substr(ltrim(substr(CAST(value AS VARCHAR), 3), '0'), 2), ''), '0')
               || 'E-' || CAST(length(substr(CAST(value AS VARCHAR), 3))
                               - length(ltrim(substr(CAST(value AS VARCHAR), 3), '0')) + 1 AS VARCHAR)
       END
       || '}' AS document
FROM model
