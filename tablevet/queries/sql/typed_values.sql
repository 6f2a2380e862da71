-- The distinct values with their column's expected type, and whether they fit it.
-- uses: distinct_values, infer_types
SELECT *,
    expected_type != 'string'
        AND replace(replace(value_kind, 'integer', 'float'), 'datetime', 'date')
            != replace(replace(expected_type, 'integer', 'float'), 'datetime', 'date') AS is_misfit,
    regexp_matches(raw_value, '\x{fffd}|[\xc2\xc3][\x80-\xbf]') AS is_garbled
FROM distinct_values JOIN infer_types USING (table_name, column_name)
