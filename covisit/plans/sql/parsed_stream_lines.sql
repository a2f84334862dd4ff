-- Each stream line split into customer and product.
SELECT line_id,
       trim(string_split(value, ',')[1], ' ') AS customer,
       trim(string_split(value, ',')[2], ' ') AS product
FROM view_stream
