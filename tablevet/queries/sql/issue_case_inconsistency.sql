-- An issue for every text column with case variants.
-- uses: case_variants
SELECT table_name, column_name,
    'case_inconsistency' AS issue_type, 'low' AS severity,
    'normalize_case' AS suggested_action, 0::BIGINT AS affected_rows, 0::DOUBLE AS affected_pct,
    list(spellings ORDER BY lower_value)[:5] AS examples, count(*) AS group_count
FROM case_variants
GROUP BY table_name, column_name
