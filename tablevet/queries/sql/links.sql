-- The discovered links, addressed by table and column.
-- uses: foreign_key_discovery
SELECT from_table AS table_name, from_column AS column_name, * FROM foreign_key_discovery
