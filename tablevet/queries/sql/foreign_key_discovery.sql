-- The key that each column most likely refers to.
-- uses: key_containment
SELECT from_table, from_column, to_table, to_column,
    lower(from_column) = lower(to_column) AND from_table != to_table AS name_match, containment
FROM key_containment JOIN named_columns ON from_table = table_name AND from_column = column_name
WHERE name_match OR (containment >= 0.8 AND distinct_count > 1 AND (is_id_like OR list_has_any(
    words, ['reports', 'parent', 'manager', 'ref', 'owner', 'supervisor', 'boss'])))
QUALIFY 1 = row_number() OVER (
    PARTITION BY from_table, from_column
    ORDER BY name_match DESC, containment DESC, from_table = to_table DESC, to_table DESC)
