-- The order lines whose order or product is unknown.
-- uses: cells
WITH checked (column_name, to_table) AS (
    VALUES ('order_id', 'trade_orders'), ('product_id', 'products')
)
SELECT row_seq, column_name, to_table, key AS orphan_key
FROM cells JOIN checked USING (column_name)
ANTI JOIN (SELECT table_name AS to_table, column_name, key FROM cells)
    USING (to_table, column_name, key)
WHERE table_name = 'order_details' AND NOT is_missing
