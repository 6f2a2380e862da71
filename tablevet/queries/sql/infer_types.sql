-- The detected and the expected type of every column.
-- uses: type_distribution, named_columns
WITH families AS (
    SELECT table_name, column_name, min(value_kind) AS family_type, sum(row_count) AS members,
        sum(sum(row_count)) OVER (PARTITION BY table_name, column_name) AS everyone
    FROM type_distribution
    GROUP BY table_name, column_name, replace(value_kind, 'integer', 'float')
),
observed AS (
    SELECT table_name, column_name, last_word,
        CASE WHEN count(family_type) > 1 THEN 'mixed' ELSE coalesce(min(family_type), 'string') END
            AS detected_type,
        coalesce(min(family_type) FILTER (10 * members >= 9 * everyone), 'string') AS dominant
    FROM named_columns LEFT JOIN families USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, detected_type,
    CASE
        WHEN last_word IN ('date', 'datetime', 'timestamp', 'at', 'dt')
            AND dominant NOT IN ('date', 'datetime') THEN 'date'
        WHEN dominant IN ('integer', 'float') THEN dominant
        WHEN last_word IN (
            'price', 'amount', 'freight', 'cost', 'total', 'discount', 'salary', 'revenue',
            'weight', 'tax', 'fee', 'margin', 'profit') THEN 'float'
        WHEN last_word IN ('quantity', 'qty', 'units', 'stock', 'count', 'age', 'year')
            THEN 'integer'
        ELSE dominant
    END AS expected_type
FROM observed
