-- Pairs added, removed or rescored when parsed stream lines join the history.
WITH stored AS (
    SELECT customer, product FROM view_history
    UNION ALL
    SELECT trim(string_split(value, ',')[1], ' ') AS customer,
           trim(string_split(value, ',')[2], ' ') AS product
    FROM view_stream
),
before_views AS (
    SELECT DISTINCT customer, product FROM view_history
    WHERE customer IS NOT NULL AND product IS NOT NULL
),
after_views AS (
    SELECT DISTINCT customer, product FROM stored
    WHERE customer IS NOT NULL AND product IS NOT NULL
),
before_norms AS (SELECT product, count(*) AS n FROM before_views GROUP BY product),
after_norms AS (SELECT product, count(*) AS n FROM after_views GROUP BY product),
before_pairs AS (
    SELECT a.product AS p1, b.product AS p2, count(*) AS co
    FROM before_views a JOIN before_views b ON a.customer = b.customer AND a.product < b.product
    GROUP BY a.product, b.product
),
after_pairs AS (
    SELECT a.product AS p1, b.product AS p2, count(*) AS co
    FROM after_views a JOIN after_views b ON a.customer = b.customer AND a.product < b.product
    GROUP BY a.product, b.product
),
before_model AS (
    SELECT p1, p2, sqrt((co * co)::DOUBLE / (n1.n * n2.n)::DOUBLE) AS value
    FROM before_pairs JOIN before_norms n1 ON n1.product = p1 JOIN before_norms n2 ON n2.product = p2
),
after_model AS (
    SELECT p1, p2, sqrt((co * co)::DOUBLE / (n1.n * n2.n)::DOUBLE) AS value
    FROM after_pairs JOIN after_norms n1 ON n1.product = p1 JOIN after_norms n2 ON n2.product = p2
)
SELECT coalesce(o.p1, n.p1) AS p1, coalesce(o.p2, n.p2) AS p2,
       o.value AS old_value, n.value AS new_value,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'removed' ELSE 'rescored' END AS change
FROM before_model o
FULL OUTER JOIN after_model n ON o.p1 = n.p1 AND o.p2 = n.p2
WHERE o.value IS DISTINCT FROM n.value
