-- An issue for every table with identical rows.
-- uses: duplicate_rows, table_sizes
SELECT table_name, NULL::VARCHAR AS column_name,
    'duplicate_rows' AS issue_type, 'high' AS severity,
    'drop_duplicates' AS suggested_action, sum(surplus_count)::BIGINT AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    list(content ORDER BY row_seq)[:5] AS examples
FROM duplicate_rows NATURAL JOIN table_sizes NATURAL JOIN whole_rows
WHERE row_seq = first_row_seq
GROUP BY table_name, row_count
