-- The score of every table.
-- uses: all_issues
SELECT table_name, row_count, count(severity) AS issues_count,
    sum(CASE severity WHEN 'critical' THEN 25 WHEN 'high' THEN 10 WHEN 'medium' THEN 5
        WHEN 'low' THEN 2 ELSE 0 END)::BIGINT AS penalty,
    greatest(100 - penalty, 0)::DOUBLE AS quality_score
FROM table_sizes LEFT JOIN all_issues USING (table_name)
GROUP BY table_name, row_count
