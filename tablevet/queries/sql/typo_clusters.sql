-- The clusters of near copies and case variants among names and places.
-- uses: similar_values
WITH RECURSIVE edges AS (
    SELECT table_name, column_name, unnest([lower(first_value), lower(second_value)]) AS term,
        unnest([lower(second_value), lower(first_value)]) AS neighbour
    FROM similar_values
),
reach AS (
    SELECT table_name, column_name, text AS member_value, row_count, lower(text) AS term
    FROM compared
    UNION
    SELECT table_name, column_name, member_value, row_count, neighbour
    FROM reach JOIN edges USING (table_name, column_name, term)
)
SELECT table_name, column_name, member_value, reach.row_count,
    arg_min(text, place) AS suggested_value, count(*) AS cluster_size
FROM reach JOIN (SELECT *, lower(text) AS term FROM compared) USING (table_name, column_name, term)
GROUP BY ALL HAVING cluster_size > 1
