-- Each customer's distinct products, sorted, with their count.
WITH views AS (
    SELECT DISTINCT customer, product
    FROM view_history
    WHERE customer IS NOT NULL AND product IS NOT NULL
)
SELECT customer, CAST(count(*) AS BIGINT) AS n_products, list_sort(list(product)) AS products
FROM views
GROUP BY customer
