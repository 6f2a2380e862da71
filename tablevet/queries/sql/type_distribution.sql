-- The cells of every column by kind.
-- uses: distinct_values
SELECT table_name, column_name, value_kind, sum(frequency)::BIGINT AS row_count
FROM distinct_values
GROUP BY ALL
