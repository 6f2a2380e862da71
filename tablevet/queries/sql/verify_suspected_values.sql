-- An issue for every doubted value that occurs in the data.
-- uses: valid_reviews, issue_typo_suspected
WITH entries AS (
    SELECT review_id, table_name, unnest(suspected_values, recursive := true),
        generate_subscripts(suspected_values, 1)::INTEGER AS entry_no
    FROM valid_reviews
),
doubted AS (
    SELECT *, cell_value AS rare_value, coalesce(suggested_value, '') != '' AS has_fix,
        regexp_replace(cell_value,
            '^[\pZ\x09-\x0d\x1c-\x1f\x85]+|[\pZ\x09-\x0d\x1c-\x1f\x85]+$', '', 'g') AS text
    FROM entries
),
counts AS (SELECT table_name, column_name, text, count(*) AS affected_rows FROM cells GROUP BY ALL)
SELECT review_id, entry_no, table_name, column_name, issue_type, 'low' AS severity,
    if(has_fix, 'correct_value', 'investigate') AS suggested_action, affected_rows,
    coalesce(round_even(10000.0 * affected_rows / nullif(row_count, 0), 0) / 100, 0)
        AS affected_pct,
    if(has_fix, [cell_value, suggested_value], [cell_value]) AS examples,
    'llm' AS detected_by, round_even(confidence, 2) AS confidence
FROM doubted NATURAL JOIN counts NATURAL JOIN table_sizes
ANTI JOIN issue_typo_suspected USING (table_name, column_name, rare_value)
