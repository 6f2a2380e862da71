-- The role of every column after the corrections, applied one by one.
-- uses: valid_reviews, foreign_key_roles
WITH entries AS (
    SELECT review_id, table_name, unnest(role_corrections, recursive := true),
        generate_subscripts(role_corrections, 1)::INTEGER AS entry_no
    FROM valid_reviews
),
turns AS (
    SELECT table_name, column_name,
        list({'role': semantic_role, 'previous': NULL::VARCHAR, 'reason': reason}
            ORDER BY review_id, entry_no) AS asked
    FROM entries GROUP BY ALL
),
folded AS (
    SELECT table_name, column_name, list_reduce(
        list_prepend(
            {'role': semantic_role, 'previous': NULL, 'reason': NULL}, coalesce(asked, [])),
        lambda held, wish: if(held.role IN ('foreign_key', wish.role), held,
            {'role': wish.role, 'previous': held.role, 'reason': wish.reason})) AS outcome
    FROM foreign_key_roles NATURAL LEFT JOIN turns
)
SELECT table_name, column_name, outcome.role AS semantic_role, outcome.previous AS previous_role,
    CASE WHEN previous_role IS NOT NULL THEN 'llm' END AS role_source, outcome.reason AS role_reason
FROM folded
