-- The 25 most pressing issues.
-- uses: all_issues
SELECT place::INTEGER AS priority_rank, printf('ISS-%03d', place) AS issue_id,
    table_name, column_name, issue_type, severity, suggested_action, affected_rows
FROM (
    SELECT *, row_number() OVER (
        ORDER BY list_position(['critical', 'high', 'medium'], severity),
            table_name, column_name NULLS FIRST, issue_type) AS place
    FROM all_issues WHERE severity IN ('critical', 'high', 'medium')
)
WHERE place <= 25
