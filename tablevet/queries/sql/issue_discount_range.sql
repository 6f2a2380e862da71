-- An issue for every discount column with values outside 0 to 1.
-- uses: numbers, foreign_key_roles, table_sizes
SELECT table_name, column_name,
    'out_of_range' AS issue_type, 'medium' AS severity,
    'investigate' AS suggested_action, count(*) AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    list(number ORDER BY row_seq)[:5] AS examples
FROM table_sizes NATURAL JOIN numbers NATURAL JOIN foreign_key_roles NATURAL JOIN named_columns
WHERE semantic_role = 'measure' AND last_word = 'discount' AND number NOT BETWEEN 0 AND 1
GROUP BY table_name, column_name, row_count
