-- Distinct views: one row per (customer, product) with both keys.
SELECT DISTINCT customer, product
FROM view_history
WHERE customer IS NOT NULL AND product IS NOT NULL
