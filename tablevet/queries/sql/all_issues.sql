-- The issues of all rules, without their examples.
-- uses: issue_duplicate_rows, issue_no_primary_key, issue_date_order, issue_missing_values
-- uses: issue_invalid_date, issue_inconsistent_format, issue_mixed_types, issue_type_mismatch
-- uses: issue_duplicate_keys, issue_orphan_foreign_key, issue_negative_measure
-- uses: issue_discount_range, issue_outlier, issue_future_date, issue_ancient_date
-- uses: issue_constant_column, issue_invalid_chars, issue_whitespace, issue_case_inconsistency
-- uses: issue_typo_suspected
SELECT 'issue_duplicate_rows' AS rule_name, * EXCLUDE (examples) FROM issue_duplicate_rows
UNION ALL BY NAME
SELECT 'issue_no_primary_key' AS rule_name, * FROM issue_no_primary_key
UNION ALL BY NAME
SELECT 'issue_date_order' AS rule_name, * EXCLUDE (examples) FROM issue_date_order
UNION ALL BY NAME
SELECT 'issue_missing_values' AS rule_name, * FROM issue_missing_values
UNION ALL BY NAME
SELECT 'issue_invalid_date' AS rule_name, * EXCLUDE (examples) FROM issue_invalid_date
UNION ALL BY NAME
SELECT 'issue_inconsistent_format' AS rule_name, * EXCLUDE (examples) FROM issue_inconsistent_format
UNION ALL BY NAME
SELECT 'issue_mixed_types' AS rule_name, * EXCLUDE (examples) FROM issue_mixed_types
UNION ALL BY NAME
SELECT 'issue_type_mismatch' AS rule_name, * EXCLUDE (examples) FROM issue_type_mismatch
UNION ALL BY NAME
SELECT 'issue_duplicate_keys' AS rule_name, * EXCLUDE (examples) FROM issue_duplicate_keys
UNION ALL BY NAME
SELECT 'issue_orphan_foreign_key' AS rule_name, * EXCLUDE (examples) FROM issue_orphan_foreign_key
UNION ALL BY NAME
SELECT 'issue_negative_measure' AS rule_name, * EXCLUDE (examples) FROM issue_negative_measure
UNION ALL BY NAME
SELECT 'issue_discount_range' AS rule_name, * EXCLUDE (examples) FROM issue_discount_range
UNION ALL BY NAME
SELECT 'issue_outlier' AS rule_name, * EXCLUDE (examples) FROM issue_outlier
UNION ALL BY NAME
SELECT 'issue_future_date' AS rule_name, * EXCLUDE (examples) FROM issue_future_date
UNION ALL BY NAME
SELECT 'issue_ancient_date' AS rule_name, * EXCLUDE (examples) FROM issue_ancient_date
UNION ALL BY NAME
SELECT 'issue_constant_column' AS rule_name, * EXCLUDE (examples) FROM issue_constant_column
UNION ALL BY NAME
SELECT 'issue_invalid_chars' AS rule_name, * EXCLUDE (examples) FROM issue_invalid_chars
UNION ALL BY NAME
SELECT 'issue_whitespace' AS rule_name, * EXCLUDE (examples) FROM issue_whitespace
UNION ALL BY NAME
SELECT 'issue_case_inconsistency' AS rule_name, * EXCLUDE (examples) FROM issue_case_inconsistency
UNION ALL BY NAME
SELECT 'issue_typo_suspected' AS rule_name, * FROM issue_typo_suspected
