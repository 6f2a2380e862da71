-- The distinct normalised values of every column.
-- uses: distinct_values
SELECT table_name, column_name, key, sum(frequency)::BIGINT AS frequency
FROM distinct_values
GROUP BY ALL
