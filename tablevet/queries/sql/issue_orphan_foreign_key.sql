-- An issue for every link with rows that point at nothing.
-- uses: links, table_sizes
SELECT table_name, column_name,
    'orphan_foreign_key' AS issue_type, 'high' AS severity,
    'investigate' AS suggested_action, sum(frequency)::BIGINT AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    list(key ORDER BY key)[:5] AS examples, to_table
FROM table_sizes NATURAL JOIN links NATURAL JOIN key_values
ANTI JOIN parent_keys USING (to_table, key)
GROUP BY table_name, column_name, row_count, to_table
