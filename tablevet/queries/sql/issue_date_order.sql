-- An issue for every pair of date columns with an end before its start.
-- uses: date_cells, table_sizes
SELECT table_name, starts.column_name || ',' || ends.column_name AS column_name,
    'date_logic_violation' AS issue_type, 'high' AS severity,
    'investigate' AS suggested_action, count(*) AS affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    list([starts.raw_value, ends.raw_value] ORDER BY row_seq)[:5] AS examples
FROM date_cells AS starts JOIN date_cells AS ends USING (table_name, row_seq)
JOIN table_sizes USING (table_name)
WHERE ends.moment < starts.moment
    AND list_has_any(starts.words, [
        'order', 'start', 'created', 'creation', 'begin', 'open', 'opened', 'birth', 'issue',
        'issued'])
    AND list_has_any(ends.words, [
        'shipped', 'ship', 'delivered', 'delivery', 'end', 'closed', 'required', 'due',
        'return', 'returned', 'received', 'hire', 'paid'])
GROUP BY table_name, starts.column_name, ends.column_name, row_count
