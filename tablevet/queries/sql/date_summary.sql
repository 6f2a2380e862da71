-- Range, layouts, and invalid and future dates of every date column.
-- uses: infer_types
SELECT table_name, column_name, min(moment) AS min_date, max(moment) AS max_date,
    coalesce(sum(frequency) FILTER (moment IS NULL), 0)::BIGINT AS invalid_date_count,
    coalesce((list(raw_value ORDER BY first_row) FILTER (frequency > 0 AND moment IS NULL))[:5], [])
        AS invalid_date_samples,
    coalesce(sum(frequency) FILTER (moment > TIMESTAMP '2025-01-01'), 0)::BIGINT
        AS future_date_count,
    list_sort(list_distinct(list(date_format))) AS detected_formats
FROM infer_types LEFT JOIN distinct_values USING (table_name, column_name)
WHERE expected_type IN ('date', 'datetime')
GROUP BY ALL
