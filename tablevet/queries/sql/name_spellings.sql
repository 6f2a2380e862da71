-- The spellings of the names and places of customers and products.
-- uses: spellings
SELECT * FROM spellings
WHERE table_name IN ('trade_customers', 'products')
    AND column_name IN ('company_name', 'city', 'country', 'product_name')
