-- The distinct non-missing values of every column.
-- uses: cells
SELECT * EXCLUDE (row_seq), count(*) AS frequency, min(row_seq) AS first_row
FROM cells WHERE NOT is_missing
GROUP BY ALL
