-- The missing-value issues after the reviews' waivers.
-- uses: valid_reviews, issue_missing_values
WITH entries AS (
    SELECT review_id, table_name, unnest(missing_assessments, recursive := true),
        generate_subscripts(missing_assessments, 1)::INTEGER AS entry_no
    FROM valid_reviews
),
waivers AS (
    SELECT table_name, column_name, false AS is_expected,
        first(reason ORDER BY review_id, entry_no) AS waiver_reason
    FROM entries WHERE entries.is_expected GROUP BY table_name, column_name
)
SELECT table_name, column_name, affected_rows,
    if(waiver_reason IS NULL, severity, 'info') AS severity,
    if(waiver_reason IS NULL, suggested_action, 'keep_as_null') AS suggested_action,
    is_expected OR waiver_reason IS NOT NULL AS is_expected, waiver_reason
FROM issue_missing_values NATURAL LEFT JOIN waivers
