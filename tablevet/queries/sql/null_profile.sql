-- The missing cells of every column.
-- uses: cells, export_columns
SELECT table_name, column_name, count(row_seq) AS row_count, count(*) FILTER (is_missing)
    AS null_count,
    coalesce(round_even(10000.0 * null_count / nullif(row_count, 0), 0) / 100, 0) AS null_pct
FROM export_columns LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
