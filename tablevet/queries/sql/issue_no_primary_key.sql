-- An issue for every table in which nothing identifies a row.
-- uses: table_profile, reference_key
SELECT table_name, NULL::VARCHAR AS column_name,
    'other' AS issue_type, 'medium' AS severity,
    'investigate' AS suggested_action, 0::BIGINT AS affected_rows, 0::DOUBLE AS affected_pct
FROM table_profile NATURAL JOIN reference_key
WHERE row_count > 0 AND len(primary_key_candidates) = 0 AND key_column IS NULL
