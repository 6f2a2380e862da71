-- An issue for every column whose name promises numbers but which holds none.
-- uses: infer_types, table_sizes
SELECT table_name, column_name,
    'type_mismatch' AS issue_type, 'high' AS severity,
    'cast_type' AS suggested_action, coalesce(sum(frequency), 0)::BIGINT AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    coalesce((list(raw_value ORDER BY first_row) FILTER (frequency > 0))[:5], []) AS examples
FROM table_sizes NATURAL JOIN infer_types NATURAL LEFT JOIN distinct_values
WHERE expected_type IN ('integer', 'float') AND detected_type NOT IN ('integer', 'float', 'mixed')
GROUP BY table_name, column_name, row_count
