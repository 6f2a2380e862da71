-- An issue for every price, quantity or similar measure with negative values.
-- uses: numbers, foreign_key_roles, table_sizes
SELECT table_name, column_name,
    'out_of_range' AS issue_type, 'high' AS severity,
    'investigate' AS suggested_action, count(*) AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    list(number ORDER BY row_seq)[:5] AS examples
FROM table_sizes NATURAL JOIN numbers NATURAL JOIN foreign_key_roles NATURAL JOIN named_columns
WHERE semantic_role = 'measure' AND number < 0 AND last_word IN (
    'price', 'quantity', 'qty', 'freight', 'amount', 'cost', 'total', 'discount', 'salary',
    'stock', 'units', 'weight', 'fee', 'age')
GROUP BY table_name, column_name, row_count
