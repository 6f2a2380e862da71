-- The normalised values of every reference key.
-- uses: key_values, reference_key
SELECT table_name AS to_table, key, true AS is_known
FROM key_values JOIN reference_key USING (table_name)
WHERE column_name = key_column
