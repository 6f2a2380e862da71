-- The first five distinct values of every column.
-- uses: distinct_values, export_columns
SELECT table_name, column_name,
    coalesce((list(raw_value ORDER BY first_row) FILTER (frequency > 0))[:5], []) AS sample_values
FROM export_columns LEFT JOIN distinct_values USING (table_name, column_name)
GROUP BY ALL
