-- Every cell of the trade exports.
SELECT 'categories' AS table_name, * FROM categories
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_seq)))
UNION ALL
SELECT 'shippers' AS table_name, * FROM shippers
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_seq)))
UNION ALL
SELECT 'employees' AS table_name, * FROM employees
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_seq)))
UNION ALL
SELECT 'trade_customers' AS table_name, * FROM trade_customers
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_seq)))
UNION ALL
SELECT 'products' AS table_name, * FROM products
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_seq)))
UNION ALL
SELECT 'trade_orders' AS table_name, * FROM trade_orders
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_seq)))
UNION ALL
SELECT 'order_details' AS table_name, * FROM order_details
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_seq)))
UNION ALL
SELECT 'shipment_scans' AS table_name, * FROM shipment_scans
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE row_seq)))
