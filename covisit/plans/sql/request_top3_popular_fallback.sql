-- Top three per valid request, or the three most viewed other products at 0.0.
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
tokens AS (
    SELECT request_id, method,
           list_filter(string_split(coalesce(query, ''), '&'), lambda t: strpos(t, '=') > 0) AS kv
    FROM request_log
),
params AS (
    SELECT request_id, method,
           list_transform(list_filter(kv, lambda t: split_part(t, '=', 1) = 'customer'),
                          lambda t: substr(t, strpos(t, '=') + 1))[-1] AS customer,
           list_transform(list_filter(kv, lambda t: split_part(t, '=', 1) = 'product'),
                          lambda t: substr(t, strpos(t, '=') + 1))[-1] AS product
    FROM tokens
),
valid AS (
    SELECT request_id, customer, product FROM params
    WHERE method = 'GET' AND customer IS NOT NULL AND product IS NOT NULL
),
fallback AS (
    SELECT v.request_id, p.product AS item,
           row_number() OVER (PARTITION BY v.request_id ORDER BY p.n DESC, p.product ASC) AS rank
    FROM valid v JOIN norms p ON p.product <> v.product
    WHERE NOT EXISTS (SELECT 1 FROM neighbors n WHERE n.product = v.product)
)
SELECT v.request_id, CAST(r.rank AS BIGINT) AS rank, r.item, r.value
FROM valid v JOIN ranked r ON r.product = v.product AND r.rank <= 3
UNION ALL
SELECT request_id, CAST(rank AS BIGINT) AS rank, item, 0.0::DOUBLE AS value
FROM fallback WHERE rank <= 3
