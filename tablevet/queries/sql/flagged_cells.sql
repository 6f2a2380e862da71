-- Every cell behind a cell-level issue.
-- uses: all_issues
WITH outlying AS (
    SELECT DISTINCT table_name, column_name, raw_value, is_outlier FROM fenced_numbers
)
SELECT table_name, row_seq, column_name, rule_name, raw_value, severity, suggested_action
FROM cells JOIN all_issues USING (table_name, column_name)
LEFT JOIN parent_keys USING (to_table, key)
LEFT JOIN (
    SELECT table_name, column_name, raw_value, frequency, is_misfit, is_garbled FROM typed_values
)
    USING (table_name, column_name, raw_value)
LEFT JOIN outlying USING (table_name, column_name, raw_value)
WHERE if(is_missing, rule_name = 'issue_missing_values' AND NOT is_expected, CASE rule_name
    WHEN 'issue_invalid_date' THEN moment IS NULL
    WHEN 'issue_mixed_types' THEN is_misfit
    WHEN 'issue_type_mismatch' THEN true
    WHEN 'issue_duplicate_keys' THEN frequency > 1
    WHEN 'issue_orphan_foreign_key' THEN is_known IS NULL
    WHEN 'issue_negative_measure' THEN number < 0
    WHEN 'issue_discount_range' THEN number NOT BETWEEN 0 AND 1
    WHEN 'issue_outlier' THEN is_outlier
    WHEN 'issue_future_date' THEN moment > TIMESTAMP '2025-01-01'
    WHEN 'issue_ancient_date' THEN moment < TIMESTAMP '1900-01-01'
    WHEN 'issue_invalid_chars' THEN is_garbled
    WHEN 'issue_whitespace' THEN text != raw_value
END)
