-- The share of every column's values in every table's key.
-- uses: parent_keys
WITH targets AS (
    SELECT table_name AS to_table, key_column AS to_column
    FROM reference_key WHERE key_column IS NOT NULL
)
SELECT table_name AS from_table, column_name AS from_column, to_table, to_column,
    count(*) AS distinct_count, count(is_known) AS matched_count,
    count(is_known) / count(*) AS containment
FROM key_values JOIN reference_key USING (table_name)
JOIN targets ON column_name IS DISTINCT FROM key_column
LEFT JOIN parent_keys USING (to_table, key)
GROUP BY ALL
