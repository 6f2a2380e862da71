-- The column of every table that other tables may point at.
-- uses: composite_key_candidates
WITH chosen AS (
    SELECT table_name,
        CASE
            WHEN NOT is_id_like THEN (
                SELECT min(s.column_name) FROM single_key_candidates AS s
                WHERE s.table_name = leading_column.table_name AND s.is_id_like)
            WHEN NOT EXISTS (
                FROM composite_key_candidates AS c
                WHERE c.table_name = leading_column.table_name
                    AND column_name IN (first_column, second_column)) THEN column_name
        END AS key_column,
        is_id_like
    FROM named_columns AS leading_column WHERE column_position = 0
)
SELECT table_name, key_column,
    CASE WHEN key_column IS NULL THEN 'none' WHEN is_id_like THEN 'first_column'
        ELSE 'unique_column' END AS key_basis
FROM chosen
