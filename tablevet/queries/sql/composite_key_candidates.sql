-- The first column pairs that identify a row, in tables without a single-column key.
-- uses: single_key_candidates
WITH ranked AS (
    SELECT table_name, column_name, null_count,
        row_number() OVER (PARTITION BY table_name ORDER BY is_id_like DESC, column_position)
            AS place
    FROM named_columns NATURAL JOIN null_profile
    WHERE table_name NOT IN (SELECT table_name FROM single_key_candidates)
    QUALIFY place <= 10 AND null_count = 0
),
complete_cells AS (SELECT * FROM raw_cells JOIN ranked USING (table_name, column_name)),
clashes AS (
    SELECT table_name, a.place AS a_place, b.place AS b_place
    FROM complete_cells AS a JOIN complete_cells AS b USING (table_name, row_seq)
    WHERE a.place < b.place
    GROUP BY table_name, a.place, b.place, a.raw_value, b.raw_value HAVING count(*) > 1
),
pairs AS (
    SELECT table_name, a.place AS a_place, b.place AS b_place,
        a.column_name AS first_column, b.column_name AS second_column
    FROM ranked AS a JOIN ranked AS b USING (table_name) WHERE a.place < b.place
)
SELECT table_name,
    row_number() OVER (PARTITION BY table_name ORDER BY a_place, b_place)::INTEGER
        AS candidate_rank,
    first_column, second_column
FROM pairs ANTI JOIN clashes USING (table_name, a_place, b_place)
QUALIFY candidate_rank <= 3
