-- The order ids that occur more than once.
-- uses: cells, whole_rows
SELECT raw_value AS order_id, count(*) AS row_count, count(DISTINCT content) AS version_count,
    min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM cells NATURAL JOIN whole_rows
WHERE table_name = 'trade_orders' AND column_name = 'order_id' AND NOT is_missing
GROUP BY ALL HAVING count(*) > 1
