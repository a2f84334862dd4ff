-- Distinct customers of each unordered product pair, by self-join.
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
)
SELECT p1, p2, CAST(co AS BIGINT) AS co FROM pair_counts
