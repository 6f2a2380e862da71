-- The role of every column before links are known.
-- uses: infer_types, cardinality_profile
WITH flags AS (
    SELECT table_name, column_name, true AS is_flag FROM distinct_values
    GROUP BY ALL
    HAVING count(*) <= 2 AND bool_and(lower(text) IN (
        'true', 'false', 'yes', 'no', 'y', 'n', 'oui', 'non', 't', 'f', '0', '1'))
)
SELECT table_name, column_name, expected_type,
    CASE
        WHEN expected_type IN ('date', 'datetime') THEN 'date'
        WHEN is_flag THEN 'flag'
        WHEN is_id_like THEN 'identifier'
        WHEN expected_type IN ('integer', 'float') THEN 'measure'
        WHEN unique_pct < 80 THEN 'category'
        ELSE 'text'
    END AS semantic_role
FROM named_columns NATURAL JOIN infer_types NATURAL JOIN cardinality_profile NATURAL LEFT JOIN flags
