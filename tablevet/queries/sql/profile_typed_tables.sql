-- The profile of the typed warehouse tables.
-- uses: typed_columns AS export_columns, null_profile, semantic_roles
SELECT table_name, column_name, row_count, null_count, distinct_count, detected_type, expected_type,
    semantic_role
FROM null_profile NATURAL JOIN cardinality_profile NATURAL JOIN infer_types
NATURAL JOIN semantic_roles
