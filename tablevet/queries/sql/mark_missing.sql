-- The missing columns of every order and customer row.
-- uses: cells, export_columns
SELECT table_name, row_seq,
    coalesce(list(column_name ORDER BY column_position) FILTER (is_missing), []) AS missing_columns,
    count(*) FILTER (is_missing)::INTEGER AS missing_count
FROM cells JOIN export_columns USING (table_name, column_name)
WHERE table_name IN ('trade_orders', 'trade_customers')
GROUP BY ALL
