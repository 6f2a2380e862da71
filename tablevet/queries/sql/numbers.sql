-- The numbers in the numeric columns.
-- uses: cells, infer_types
SELECT table_name, column_name, row_seq, raw_value, number
FROM cells JOIN infer_types USING (table_name, column_name)
WHERE expected_type IN ('integer', 'float') AND number IS NOT NULL
