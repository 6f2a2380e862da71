-- An issue for every numeric or boolean column with values of another kind.
-- uses: typed_values, foreign_key_roles, table_sizes
SELECT table_name, column_name,
    'mixed_types' AS issue_type, if(semantic_role = 'measure', 'high', 'medium') AS severity,
    'cast_type' AS suggested_action, sum(frequency)::BIGINT AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    list(raw_value ORDER BY first_row)[:5] AS examples
FROM table_sizes NATURAL JOIN typed_values NATURAL JOIN foreign_key_roles
WHERE detected_type = 'mixed' AND expected_type IN ('integer', 'float', 'boolean') AND is_misfit
GROUP BY table_name, column_name, row_count, semantic_role
