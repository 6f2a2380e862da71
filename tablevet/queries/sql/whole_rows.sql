-- Every row as a list of its cells, with nulls as empty text.
-- uses: raw_cells, export_columns
SELECT table_name, row_seq, list(coalesce(raw_value, '') ORDER BY column_position) AS content
FROM raw_cells JOIN export_columns USING (table_name, column_name)
GROUP BY ALL
