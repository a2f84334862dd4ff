-- Distinct customers of each product and the column norm sqrt(n).
WITH views AS (
    SELECT DISTINCT customer, product
    FROM view_history
    WHERE customer IS NOT NULL AND product IS NOT NULL
)
SELECT product, CAST(count(*) AS BIGINT) AS n, sqrt(count(*)) AS norm
FROM views
GROUP BY product
