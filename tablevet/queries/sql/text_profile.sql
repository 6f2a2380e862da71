-- Lengths, edge white space and garbled characters of every text column.
-- uses: typed_values
SELECT table_name, column_name,
    min(length(raw_value))::INTEGER AS min_length, max(length(raw_value))::INTEGER AS max_length,
    coalesce(sum(frequency) FILTER (text != raw_value), 0)::BIGINT AS whitespace_count,
    coalesce((list(raw_value ORDER BY first_row) FILTER (text != raw_value))[:5], [])
        AS whitespace_samples,
    coalesce(sum(frequency) FILTER (is_garbled), 0)::BIGINT AS invalid_char_count,
    coalesce((list(raw_value ORDER BY first_row) FILTER (is_garbled))[:5], [])
        AS invalid_char_samples
FROM typed_values WHERE expected_type IN ('string', 'boolean')
GROUP BY ALL
