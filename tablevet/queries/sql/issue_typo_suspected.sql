-- An issue for every pair of nearly equal labels.
-- uses: label_spellings AS compared, near_copies, table_sizes
SELECT table_name, column_name,
    if(second_count < first_count, second_value, first_value) AS rare_value,
    if(second_count < first_count, first_value, second_value) AS common_value,
    'typo_suspected' AS issue_type, 'low' AS severity,
    'correct_value' AS suggested_action, second_count AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    0.6::DOUBLE AS confidence
FROM near_copies NATURAL JOIN table_sizes
