-- Every group of identical rows.
-- uses: whole_rows
SELECT table_name, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
    count(*) AS copy_count, count(*) - 1 AS surplus_count
FROM whole_rows
GROUP BY table_name, content HAVING count(*) > 1
