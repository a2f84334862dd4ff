-- The ten products with most distinct customers.
WITH views AS (
    SELECT DISTINCT customer, product
    FROM view_history
    WHERE customer IS NOT NULL AND product IS NOT NULL
),
norms AS (
    SELECT product, count(*) AS n FROM views GROUP BY product
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, product ASC) AS BIGINT) AS rank, product, CAST(n AS BIGINT) AS n
FROM norms
ORDER BY n DESC, product ASC
LIMIT 10
