-- The column profile of all order lines.
-- uses: cells
SELECT column_name, count(*) AS row_count, count(*) FILTER (is_missing) AS null_count,
    count(DISTINCT raw_value) FILTER (NOT is_missing) AS distinct_count,
    count(number) AS number_count, count(*) FILTER (number < 0) AS negative_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM cells WHERE table_name = 'order_details'
GROUP BY ALL
