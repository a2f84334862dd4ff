-- Per day of arrival: requests, valid requests, and those answered from neighbours or the fallback.
WITH views AS (
    SELECT DISTINCT customer, product
    FROM view_history
    WHERE customer IS NOT NULL AND product IS NOT NULL
),
paired AS (
    SELECT DISTINCT a.product
    FROM views a JOIN views b ON a.customer = b.customer AND a.product <> b.product
),
tokens AS (
    SELECT request_id, received_at, method,
           list_filter(string_split(coalesce(query, ''), '&'), lambda t: strpos(t, '=') > 0) AS kv
    FROM request_log
),
params AS (
    SELECT request_id, received_at, method,
           list_transform(list_filter(kv, lambda t: split_part(t, '=', 1) = 'customer'),
                          lambda t: substr(t, strpos(t, '=') + 1))[-1] AS customer,
           list_transform(list_filter(kv, lambda t: split_part(t, '=', 1) = 'product'),
                          lambda t: substr(t, strpos(t, '=') + 1))[-1] AS product
    FROM tokens
),
flagged AS (
    SELECT CAST(CAST(received_at AS TIMESTAMP) AS DATE) AS day,
           coalesce(r.method = 'GET' AND r.customer IS NOT NULL AND r.product IS NOT NULL, false) AS valid,
           p.product IS NOT NULL AS has_neighbors
    FROM params r LEFT JOIN paired p ON p.product = r.product
)
SELECT day,
       count(*) AS requests,
       count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE valid AND has_neighbors) AS from_neighbors,
       count(*) FILTER (WHERE valid AND NOT has_neighbors) AS from_fallback
FROM flagged
GROUP BY day
