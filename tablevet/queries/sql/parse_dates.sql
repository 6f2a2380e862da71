-- Every date cell of the orders and scans as a timestamp.
-- uses: cells
SELECT table_name, row_seq, column_name, moment AS parsed_at
FROM cells
WHERE column_name IN ('order_date', 'required_date', 'shipped_date', 'payment_due', 'scanned_at')
