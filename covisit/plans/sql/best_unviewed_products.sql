-- Per customer, the three unviewed products most similar to any viewed one.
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
candidates AS (
    SELECT v.customer, n.item, max(n.value) AS value,
           min(struct_pack(loss := -n.value, product := v.product)).product AS because
    FROM views v JOIN neighbors n USING (product)
    WHERE NOT EXISTS (SELECT 1 FROM views s WHERE s.customer = v.customer AND s.product = n.item)
    GROUP BY v.customer, n.item
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer ORDER BY value DESC, item) AS rank FROM candidates
)
SELECT customer, rank, item, value, because FROM ranked WHERE rank <= 3
