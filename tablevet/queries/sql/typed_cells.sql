-- Every cell of the typed warehouse tables, as text.
SELECT table_name, 0 AS row_seq, column_name, raw_value FROM (
    SELECT 'customer' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'part' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM part)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM orders)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lineitem' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'events' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM events)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'documents' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM documents)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(*)))
)
