-- An issue for every date column that mixes layouts.
-- uses: date_summary
SELECT table_name, column_name,
    'inconsistent_format' AS issue_type, 'medium' AS severity,
    'standardize_format' AS suggested_action, 0::BIGINT AS affected_rows, 0::DOUBLE AS affected_pct,
    detected_formats[:5] AS examples
FROM date_summary WHERE len(detected_formats) > 1
