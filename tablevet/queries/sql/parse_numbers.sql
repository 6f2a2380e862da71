-- Every line price, freight and weight as a number.
-- uses: cells
SELECT table_name, row_seq, column_name, number AS number_value,
    CASE WHEN is_missing THEN 'missing' WHEN number IS NULL THEN 'invalid' ELSE 'number' END
        AS parse_status
FROM cells
WHERE column_name IN ('unit_price', 'freight', 'gross_weight') AND table_name != 'products'
