-- The non-missing cells of the date columns.
-- uses: cells, infer_types
SELECT * FROM cells NATURAL JOIN infer_types NATURAL JOIN named_columns
WHERE expected_type IN ('date', 'datetime') AND NOT is_missing
