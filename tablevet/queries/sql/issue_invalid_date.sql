-- An issue for every date column with values that are no date.
-- uses: typed_values, table_sizes
SELECT table_name, column_name,
    'invalid_date' AS issue_type, 'medium' AS severity,
    'cast_type' AS suggested_action, sum(frequency)::BIGINT AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    list(raw_value ORDER BY first_row)[:5] AS examples
FROM table_sizes NATURAL JOIN typed_values
WHERE expected_type IN ('date', 'datetime') AND moment IS NULL
GROUP BY table_name, column_name, row_count
