-- The kind and date layout of every distinct value of the orders and scans.
-- uses: distinct_values
SELECT table_name, column_name, raw_value, frequency AS row_count, value_kind, date_format
FROM distinct_values WHERE table_name IN ('trade_orders', 'shipment_scans')
