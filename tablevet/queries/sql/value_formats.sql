-- Every format in which each column's values are written.
-- uses: cells
WITH formats AS (
    SELECT table_name, column_name,
        regexp_replace(regexp_replace(text, '[0-9]+', '9', 'g'), '[\pL\pM]+', 'A', 'g')
            AS value_format,
        count(*) AS row_count, min(row_seq) AS first_row, min_by(raw_value, row_seq) AS example
    FROM cells
    WHERE NOT is_missing
    GROUP BY ALL
)
SELECT table_name, column_name, value_format, row_count,
    100 * row_count / sum(row_count) OVER (PARTITION BY table_name, column_name) AS share_pct,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY row_count DESC, first_row)
        AS format_rank,
    example
FROM formats
