-- The values that do not fit their column's expected type.
-- uses: typed_values
SELECT table_name, column_name, expected_type,
    coalesce(sum(frequency) FILTER (is_misfit), 0)::BIGINT AS nonconforming_count,
    coalesce((list(raw_value ORDER BY first_row) FILTER (is_misfit))[:5], [])
        AS nonconforming_samples
FROM infer_types LEFT JOIN typed_values USING (table_name, column_name, expected_type)
GROUP BY ALL
