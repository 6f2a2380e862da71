-- An issue for every column with only one value.
-- uses: sample_values, table_sizes
SELECT table_name, column_name,
    'constant_column' AS issue_type, 'low' AS severity,
    'investigate' AS suggested_action, row_count AS affected_rows, 100::DOUBLE AS affected_pct,
    sample_values AS examples
FROM sample_values NATURAL JOIN table_sizes WHERE len(sample_values) = 1 AND row_count > 1
