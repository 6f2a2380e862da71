-- Size, repeated rows and key candidates of every table.
-- uses: table_sizes, duplicate_rows, composite_key_candidates
WITH surplus AS (SELECT table_name, sum(surplus_count) AS copies FROM duplicate_rows GROUP BY ALL),
candidates AS (
    SELECT table_name, list([column_name] ORDER BY candidate_rank) AS keys
    FROM single_key_candidates GROUP BY ALL
    UNION ALL
    SELECT table_name, list([first_column, second_column] ORDER BY candidate_rank)
    FROM composite_key_candidates GROUP BY ALL
)
SELECT table_name, row_count, column_count, coalesce(copies, 0)::BIGINT AS duplicate_row_count,
    coalesce(keys, []) AS primary_key_candidates
FROM table_sizes NATURAL LEFT JOIN surplus NATURAL LEFT JOIN candidates
