-- The customer and product parameters of each request.
WITH tokens AS (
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
)
SELECT request_id, customer, product FROM params
