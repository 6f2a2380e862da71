-- The numbered foreign key map.
-- uses: orphan_keys
WITH repeats AS (
    SELECT table_name, column_name, max(frequency) AS most FROM key_values GROUP BY ALL
)
SELECT printf('REL-%03d', row_number() OVER (ORDER BY from_table, column_position))
        AS relationship_id,
    from_table, from_column, to_table, to_column,
    if(most = 1, 'one_to_one', 'many_to_one') AS cardinality, match_pct, orphan_count,
    if(name_match, if(containment >= 0.8, 'both', 'name_match'), 'value_overlap')
        AS detection_method,
    if(name_match, if(containment >= 0.8, 0.95, 0.7), 0.6)::DOUBLE AS confidence
FROM links NATURAL JOIN orphan_keys NATURAL JOIN export_columns NATURAL JOIN repeats
