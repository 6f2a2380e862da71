-- A graded issue for every column with gaps.
-- uses: foreign_key_roles
WITH gaps AS (
    SELECT *,
        is_self_reference AND (null_count = 1 OR 20 * null_count <= row_count)
        OR semantic_role = 'date' AND list_has_any(words, [
            'shipped', 'delivered', 'delivery', 'closed', 'end', 'ended', 'cancelled',
            'canceled', 'returned', 'paid', 'completed', 'resolved', 'termination',
            'terminated', 'left', 'discontinued', 'received']) AS is_expected
    FROM null_profile NATURAL JOIN named_columns NATURAL JOIN foreign_key_roles
    WHERE null_count > 0
)
SELECT table_name, column_name, 'missing_values' AS issue_type,
    CASE
        WHEN is_expected THEN 'info'
        WHEN semantic_role = 'identifier' THEN 'critical'
        WHEN semantic_role = 'foreign_key' OR null_pct >= 50 THEN 'high'
        WHEN null_pct >= 5 THEN 'medium'
        ELSE 'low'
    END AS severity,
    CASE if(is_expected, NULL, semantic_role)
        WHEN 'identifier' THEN 'drop_rows'
        WHEN 'foreign_key' THEN 'investigate'
        WHEN 'measure' THEN 'impute_median'
        WHEN 'category' THEN 'impute_constant'
        WHEN 'flag' THEN 'impute_mode'
        ELSE 'keep_as_null'
    END AS suggested_action,
    null_count AS affected_rows, null_pct AS affected_pct, is_expected
FROM gaps
