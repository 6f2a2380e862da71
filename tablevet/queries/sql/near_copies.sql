-- The similar pairs among the spellings in a relation named compared, by comparing them all.
WITH RECURSIVE eligible AS (
    FROM compared WHERE length(text) >= 4 AND NOT regexp_matches(text, '\p{Nd}')
),
pairs AS MATERIALIZED (
    SELECT table_name, column_name, a.text AS first_value, b.text AS second_value,
        a.row_count AS first_count, b.row_count AS second_count, row_number() OVER () AS pair,
        length(lower(a.text)) + length(lower(b.text)) AS both_lengths
    FROM eligible AS a JOIN eligible AS b USING (table_name, column_name)
    WHERE a.place < b.place
        AND CASE WHEN 10 * abs(length(a.text) - length(b.text)) <= both_lengths THEN
            10 * levenshtein(
                regexp_replace(lower(a.text), '[^ -~]', '?', 'g'),
                regexp_replace(lower(b.text), '[^ -~]', '?', 'g')) <= both_lengths END
),
pieces AS (
    SELECT pair, lower(first_value) AS x, lower(second_value) AS y, 0::BIGINT AS matched FROM pairs
    UNION ALL
    SELECT pair,
        unnest([left(x, instr(x, block) - 1), substr(x, instr(x, block) + length(block))]),
        unnest([left(y, instr(y, block) - 1), substr(y, instr(y, block) + length(block))]),
        length(block)
    FROM (
        SELECT *, flatten([
            [substr(x, start, size) FOR start IN range(1, length(x) - size + 2)
                IF contains(y, substr(x, start, size))]
            FOR size IN range(length(x), 0, -1)])[1] AS block
        FROM pieces
    )
    WHERE block IS NOT NULL
)
SELECT table_name, column_name, first_value, second_value, first_count, second_count,
    sum(matched) / any_value(both_lengths) AS similarity
FROM pairs JOIN pieces USING (pair)
GROUP BY ALL HAVING similarity >= 0.9 AND similarity < 1
