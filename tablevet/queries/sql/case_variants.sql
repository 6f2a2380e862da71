-- The values that a text column spells in several letter cases.
-- uses: typed_values
SELECT table_name, column_name, lower(text) AS lower_value,
    list_sort(list(DISTINCT text)) AS spellings, sum(frequency)::BIGINT AS row_count
FROM typed_values WHERE expected_type IN ('string', 'boolean')
GROUP BY ALL HAVING count(DISTINCT text) > 1
