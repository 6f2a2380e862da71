-- The exact quartiles of every numeric column.
-- uses: numbers
SELECT table_name, column_name, count(*) AS number_count,
    round_even(quantile_cont(number, 0.25), 4) AS q1,
    round_even(quantile_cont(number, 0.5), 4) AS median,
    round_even(quantile_cont(number, 0.75), 4) AS q3
FROM numbers
GROUP BY table_name, column_name
