-- The complete and unique columns of every table.
-- uses: named_columns, null_profile, cardinality_profile
SELECT table_name, column_name, is_id_like,
    row_number() OVER (PARTITION BY table_name ORDER BY is_id_like DESC, column_name)::INTEGER
        AS candidate_rank
FROM named_columns NATURAL JOIN null_profile NATURAL JOIN cardinality_profile
WHERE is_unique AND null_count = 0
