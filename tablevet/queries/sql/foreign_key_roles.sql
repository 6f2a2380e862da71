-- The role of every column once links are known.
-- uses: semantic_roles, links
SELECT table_name, column_name, semantic_role AS profiled_role,
    if(to_table IS NULL, semantic_role, 'foreign_key') AS semantic_role,
    to_table, to_table IS NOT DISTINCT FROM table_name AS is_self_reference
FROM semantic_roles NATURAL LEFT JOIN links
