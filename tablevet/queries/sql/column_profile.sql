-- The full profile of every column.
-- uses: null_profile, semantic_roles, sample_values, top_values, nonconforming_values
-- uses: numeric_summary, quartiles, iqr_outliers, date_summary, text_profile, case_variants
WITH tops AS (
    SELECT table_name, column_name, list(raw_value ORDER BY value_rank) AS commonest,
        list(row_count ORDER BY value_rank) AS their_counts
    FROM top_values GROUP BY ALL
),
variants AS (
    SELECT table_name, column_name, count(*) AS group_count FROM case_variants GROUP BY ALL
)
SELECT table_name, column_name, column_position, detected_type, expected_type, semantic_role,
    null_count, null_pct, distinct_count, unique_pct, is_unique, sample_values,
    coalesce(commonest, []) AS top_values, coalesce(their_counts, []) AS top_counts,
    nonconforming_count, min_value, max_value, mean_value, std_value, zero_count, negative_count,
    q1, median, q3, outlier_count, min_date, max_date, invalid_date_count, future_date_count,
    detected_formats, min_length, max_length, whitespace_count, invalid_char_count,
    CASE WHEN min_length IS NOT NULL THEN coalesce(group_count, 0) END AS case_variants_count
FROM export_columns NATURAL JOIN infer_types NATURAL JOIN semantic_roles NATURAL JOIN null_profile
NATURAL JOIN cardinality_profile NATURAL JOIN sample_values NATURAL JOIN nonconforming_values
NATURAL LEFT JOIN tops NATURAL LEFT JOIN numeric_summary NATURAL LEFT JOIN quartiles
NATURAL LEFT JOIN iqr_outliers NATURAL LEFT JOIN date_summary NATURAL LEFT JOIN text_profile
NATURAL LEFT JOIN variants
