-- An issue for every table whose key is not unique.
-- uses: reference_key, table_sizes
SELECT table_name, column_name,
    'duplicate_keys' AS issue_type, 'critical' AS severity,
    'investigate' AS suggested_action, coalesce(sum(frequency), 0)::BIGINT AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    coalesce((list(raw_value ORDER BY first_row) FILTER (frequency > 0))[:5], []) AS examples
FROM table_sizes NATURAL JOIN reference_key NATURAL JOIN cardinality_profile
NATURAL LEFT JOIN (FROM distinct_values WHERE frequency > 1)
WHERE column_name = key_column AND NOT is_unique
GROUP BY table_name, column_name, row_count
