-- The columns of the typed warehouse tables.
-- uses: typed_cells AS raw_cells
SELECT DISTINCT table_name, column_name, 0 AS column_position FROM raw_cells
