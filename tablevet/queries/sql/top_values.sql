-- The five most frequent values of every column.
-- uses: distinct_values
SELECT table_name, column_name,
    row_number() OVER (
        PARTITION BY table_name, column_name ORDER BY frequency DESC, first_row)::INTEGER
        AS value_rank,
    raw_value, frequency AS row_count
FROM distinct_values
QUALIFY value_rank <= 5
