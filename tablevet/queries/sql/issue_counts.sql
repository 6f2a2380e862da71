-- The number of issues in total, by severity and by type.
-- uses: all_issues
SELECT 'total' AS breakdown, 'all' AS label, count(*) AS issues_count FROM all_issues
UNION ALL
SELECT 'severity', severity, count(rule_name)
FROM (SELECT unnest(['critical', 'high', 'medium', 'low', 'info']) AS severity)
LEFT JOIN all_issues USING (severity) GROUP BY severity
UNION ALL
SELECT 'issue_type', issue_type, count(*) FROM all_issues GROUP BY issue_type
