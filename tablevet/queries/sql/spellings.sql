-- The distinct stripped values of every column, ranked from the commonest.
-- uses: distinct_values
SELECT table_name, column_name, text, sum(frequency)::BIGINT AS row_count,
    row_number() OVER (per_column ORDER BY sum(frequency) DESC, min(first_row)) AS place,
    count(*) OVER per_column AS vocabulary
FROM distinct_values
GROUP BY table_name, column_name, text
WINDOW per_column AS (PARTITION BY table_name, column_name)
