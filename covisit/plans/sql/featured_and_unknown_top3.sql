-- Top three or fallback for P10007 and the unknown P99999999.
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
),
neighbors AS (
    SELECT p1 AS product, p2 AS item, value FROM model
    UNION ALL
    SELECT p2 AS product, p1 AS item, value FROM model
),
ranked AS (
    SELECT product, item, value,
           row_number() OVER (PARTITION BY product ORDER BY value DESC, item ASC) AS rank
    FROM neighbors
),
fallback AS (
    SELECT row_number() OVER (ORDER BY item) AS rank, item, 0.0::DOUBLE AS value
    FROM (SELECT DISTINCT p1 AS item FROM model ORDER BY item LIMIT 3)
),
wanted AS (SELECT unnest(['P10007', 'P99999999']) AS product)
SELECT w.product, CAST(r.rank AS BIGINT) AS rank, r.item, r.value
FROM wanted w JOIN ranked r ON r.product = w.product AND r.rank <= 3
UNION ALL
SELECT w.product, CAST(f.rank AS BIGINT) AS rank, f.item, f.value
FROM wanted w, fallback f
WHERE NOT EXISTS (SELECT 1 FROM neighbors n WHERE n.product = w.product)
