-- The numbers with their column's unrounded fences.
-- uses: numbers
WITH fences AS (
    SELECT table_name, column_name,
        quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM numbers GROUP BY table_name, column_name
)
SELECT *, greatest(low - number, number - high) > 1e-9 AS is_outlier
FROM numbers NATURAL JOIN fences
