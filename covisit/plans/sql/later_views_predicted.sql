-- How well similar and popular products predict the streamed views.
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
streamed AS (
    SELECT DISTINCT trim(string_split(value, ',')[1], ' ') AS customer, trim(string_split(value, ',')[2], ' ') AS product
    FROM view_stream
),
tests AS (
    SELECT customer, product FROM streamed
    WHERE product IS NOT NULL AND customer IN (SELECT customer FROM views)
    EXCEPT SELECT customer, product FROM views
),
tested AS (
    SELECT DISTINCT customer FROM tests
),
candidates AS (
    SELECT 'similar' AS method, v.customer, n.item, max(n.value) AS score
    FROM tested JOIN views v USING (customer) JOIN neighbors n USING (product)
    GROUP BY v.customer, n.item
    UNION ALL
    SELECT 'popular', customer, product, n FROM tested, norms
),
ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY method, c.customer ORDER BY score DESC, item) AS rank
    FROM candidates c ANTI JOIN views v ON v.customer = c.customer AND v.product = c.item
),
given AS (
    SELECT method, count(*) AS recommended, count(t.product) AS hits
    FROM ranked r LEFT JOIN tests t ON t.customer = r.customer AND t.product = r.item
    WHERE rank <= 3
    GROUP BY method
),
sizes AS (
    SELECT (SELECT count(*) FROM tested) AS customers, (SELECT count(*) FROM tests) AS test_pairs
)
SELECT m.method, customers, test_pairs, coalesce(recommended, 0) AS recommended, coalesce(hits, 0) AS hits,
       hits / nullif(recommended, 0) AS precision, coalesce(hits, 0) / nullif(test_pairs, 0) AS recall
FROM (VALUES ('similar'), ('popular')) m(method), sizes LEFT JOIN given g ON g.method = m.method
