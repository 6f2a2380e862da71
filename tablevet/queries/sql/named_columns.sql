-- Every column with the words of its name.
-- uses: export_columns
SELECT *,
    regexp_extract_all(
        lower(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1 \2', 'g')), '[a-z0-9]+')
            AS words,
    coalesce(words[-1], '') AS last_word,
    last_word IN ('id', 'code', 'key', 'ref', 'no', 'num', 'number') AS is_id_like
FROM export_columns
