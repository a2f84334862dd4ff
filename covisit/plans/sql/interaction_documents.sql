-- Each history row as a JSON document.
SELECT CAST(to_json({'customer': customer, 'product': product}) AS VARCHAR) AS document
FROM view_history
