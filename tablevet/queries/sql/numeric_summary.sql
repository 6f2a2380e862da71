-- Range, mean, spread, zeros and negatives of every numeric column.
-- uses: numbers
SELECT table_name, column_name, count(*) AS number_count,
    round_even(min(number), 4) AS min_value, round_even(max(number), 4) AS max_value,
    round_even(favg(number), 4) AS mean_value, round_even(stddev_samp(number), 4) AS std_value,
    count(*) FILTER (number = 0) AS zero_count, count(*) FILTER (number < 0) AS negative_count
FROM numbers
GROUP BY table_name, column_name
