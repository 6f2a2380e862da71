-- The normalised keys of every order line.
-- uses: cells
SELECT row_seq,
    max(key) FILTER (column_name = 'order_id') AS order_key,
    max(key) FILTER (column_name = 'product_id') AS product_key
FROM cells WHERE table_name = 'order_details'
GROUP BY ALL
