-- An issue for every text column with wrongly decoded characters.
-- uses: typed_values, table_sizes
SELECT table_name, column_name,
    'encoding_error' AS issue_type, 'medium' AS severity,
    'reencode' AS suggested_action, sum(frequency)::BIGINT AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    list(raw_value ORDER BY first_row)[:5] AS examples
FROM table_sizes NATURAL JOIN typed_values
WHERE expected_type IN ('string', 'boolean') AND is_garbled
GROUP BY table_name, column_name, row_count
