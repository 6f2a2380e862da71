-- The distinct values of every column.
-- uses: distinct_values, export_columns
SELECT table_name, column_name,
    coalesce(sum(frequency), 0)::BIGINT AS value_count, count(raw_value) AS distinct_count,
    coalesce(round_even(10000.0 * distinct_count / nullif(value_count, 0), 0) / 100, 0)
        AS unique_pct,
    value_count > 0 AND value_count = distinct_count AS is_unique
FROM export_columns LEFT JOIN distinct_values USING (table_name, column_name)
GROUP BY table_name, column_name
