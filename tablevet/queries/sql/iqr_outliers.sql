-- The outliers of every numeric column.
-- uses: fenced_numbers
SELECT table_name, column_name, round_even(low, 4) AS low_fence, round_even(high, 4) AS high_fence,
    coalesce(sum(frequency) FILTER (is_outlier), 0)::BIGINT AS outlier_count,
    coalesce((list(round_even(number, 4) ORDER BY number DESC) FILTER (is_outlier))[:5], [])
        AS outlier_samples
FROM (SELECT * EXCLUDE (row_seq, raw_value), count(*) AS frequency FROM fenced_numbers GROUP BY ALL)
GROUP BY table_name, column_name, low, high
