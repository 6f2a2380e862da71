-- An issue for every date column with dates before 1900.
-- uses: date_cells, table_sizes
SELECT table_name, column_name,
    'out_of_range' AS issue_type, 'medium' AS severity,
    'investigate' AS suggested_action, count(*) AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    list(raw_value ORDER BY row_seq)[:5] AS examples
FROM table_sizes NATURAL JOIN date_cells
WHERE moment < TIMESTAMP '1900-01-01'
GROUP BY table_name, column_name, row_count
