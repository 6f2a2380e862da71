-- The columns of the trade exports, in order.
SELECT table_name, unnest(names) AS column_name,
    (generate_subscripts(names, 1) - 1)::INTEGER AS column_position
FROM (VALUES
    ('categories', [
        'category_id', 'category_name', 'description', 'parent_category']),
    ('shippers', [
        'shipper_id', 'company_name', 'account_manager']),
    ('employees', [
        'employee_id', 'employee_name', 'title', 'city', 'country', 'reports_to', 'birth_date',
        'hire_date']),
    ('trade_customers', [
        'customer_id', 'company_name', 'contact_name', 'contact_title', 'city', 'country',
        'postal_code', 'is_active', 'notes']),
    ('products', [
        'product_id', 'product_name', 'quantity_per_unit', 'unit_price', 'discontinued',
        'category_id', 'tariff_code']),
    ('trade_orders', [
        'order_id', 'customer_id', 'employee_id', 'order_date', 'required_date', 'shipped_date',
        'shipper_id', 'freight', 'payment_due', 'customs_fee', 'currency']),
    ('order_details', [
        'order_id', 'product_id', 'unit_price', 'quantity', 'discount']),
    ('shipment_scans', [
        'scanned_at', 'order_id', 'shipper_id', 'depot', 'scan_status', 'gross_weight',
        'damaged', 'remark'])
) AS exports (table_name, names)
