-- An issue for every measure with outliers.
-- uses: iqr_outliers, foreign_key_roles, table_sizes
SELECT table_name, column_name,
    'outlier' AS issue_type, 'low' AS severity,
    'flag_only' AS suggested_action, any_value(outlier_count) AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    any_value(outlier_samples) AS examples
FROM table_sizes NATURAL JOIN iqr_outliers NATURAL JOIN foreign_key_roles
WHERE semantic_role = 'measure' AND outlier_count > 0
GROUP BY table_name, column_name, row_count
